-- Reference SQL (DuckDB): per run and continent, named countries counted on every continent they span.
WITH b AS ({{build_countries}}),
e AS (SELECT run_id, commonName, unnest(continents) AS continent FROM b)
SELECT run_id, continent, count(commonName) AS n_countries FROM e GROUP BY ALL
