-- Reference SQL (DuckDB): per run and continent, the two largest countries by area, ties kept.
WITH b AS ({{build_countries}}),
e AS (SELECT run_id, unnest(continents) AS continent, commonName, area FROM b)
SELECT run_id, continent, commonName, area FROM (
  SELECT *, rank() OVER (PARTITION BY run_id, continent ORDER BY area DESC NULLS LAST) AS r FROM e)
WHERE r <= 2
