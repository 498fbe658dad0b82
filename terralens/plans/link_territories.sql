-- Reference SQL (DuckDB): profile records with the one territory that carries both their names.
WITH {{first_landed}},
keyed AS (SELECT DISTINCT territory_id, trim(regexp_replace(lower(name.common), '[\t-\r ]+', ' ', 'g')) AS c,
                 trim(regexp_replace(lower(name.official), '[\t-\r ]+', ' ', 'g')) AS o FROM territory_feed),
records AS (SELECT run_id, pos, trim(regexp_replace(lower(name.common), '[\t-\r ]+', ' ', 'g')) AS c,
                   trim(regexp_replace(lower(name.official), '[\t-\r ]+', ' ', 'g')) AS o FROM profile_first)
SELECT r.run_id, r.pos, count(k.territory_id) AS candidates,
       CASE WHEN count(k.territory_id) = 1 THEN min(k.territory_id) END AS territory_id
FROM records r LEFT JOIN keyed k ON k.c = r.c AND k.o = r.o AND r.c <> '' AND r.o <> ''
GROUP BY r.run_id, r.pos
