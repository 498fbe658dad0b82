-- Reference SQL (DuckDB): linked profile records with the territory version valid when they were fetched.
WITH {{first_landed}},
linked AS (
  SELECT l.territory_id, p.run_id, p.pos, p.fetched_at, p.independent, nullif(p.currencies[1].code, '') AS code
  FROM ({{link_territories}}) l JOIN profile_first p ON p.run_id = l.run_id AND p.pos = l.pos WHERE l.territory_id IS NOT NULL)
SELECT l.run_id, l.pos, l.territory_id, v.version,
       CASE WHEN v.version IS NOT NULL THEN v.independent IS NOT DISTINCT FROM l.independent END AS same_independent,
       CASE WHEN v.version IS NOT NULL THEN v.currencyCode IS NOT DISTINCT FROM l.code END AS same_currency
FROM linked l LEFT JOIN ({{territory_history}}) v
  ON v.territory_id = l.territory_id AND v.valid_from <= l.fetched_at AND (v.valid_to IS NULL OR v.valid_to > l.fetched_at)
