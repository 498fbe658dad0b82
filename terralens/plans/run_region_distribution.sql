-- Reference SQL (DuckDB): per run and region, countries and their share of the run, half up to two places.
WITH b AS ({{build_countries}}),
c AS (SELECT run_id, region, count(*) AS n FROM b GROUP BY ALL)
SELECT run_id, region, n AS n_countries, CAST((n * 20000 + t) // (2 * t) AS DOUBLE) / 100 AS pct
FROM (SELECT *, sum(n) OVER (PARTITION BY run_id) AS t FROM c)
