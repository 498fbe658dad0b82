-- Reference SQL (DuckDB): one row per territory, merged from the three feeds.
WITH {{first_landed}},
linked AS (
  SELECT l.territory_id, p.* FROM ({{link_territories}}) l JOIN profile_first p ON p.run_id = l.run_id AND p.pos = l.pos
  WHERE l.territory_id IS NOT NULL),
newest AS (SELECT * FROM linked QUALIFY row_number() OVER (PARTITION BY territory_id ORDER BY fetched_at DESC, run_id DESC, pos DESC) = 1),
single_p AS (SELECT run_id, name.common AS c FROM profile_first GROUP BY ALL HAVING count(*) = 1),
single_g AS (SELECT run_id, name.common AS c, any_value(pos) AS pos FROM geography_first GROUP BY ALL HAVING count(*) = 1),
paired AS (
  SELECT l.territory_id, g.area, g.continents FROM linked l
  JOIN single_p s ON s.run_id = l.run_id AND s.c = l.name.common JOIN single_g t ON t.run_id = l.run_id AND t.c = l.name.common
  JOIN geography_first g ON g.run_id = t.run_id AND g.pos = t.pos
  QUALIFY row_number() OVER (PARTITION BY l.territory_id ORDER BY l.fetched_at DESC, l.run_id DESC, l.pos DESC) = 1)
SELECT c.territory_id, c.commonName, c.officialName, c.independent, c.currencyCode, c.population, n.region, n.subregion,
       n.capital, list_transform(n.languages, lambda x: x.name) AS languages, q.area, q.continents
FROM ({{stream_current_territories}}) c LEFT JOIN newest n USING (territory_id) LEFT JOIN paired q USING (territory_id)
