-- Reference SQL (DuckDB): per run and language name, the countries listing it.
WITH b AS ({{build_countries}}),
e AS (SELECT run_id, unnest(list_distinct(languages)) AS language FROM b)
SELECT run_id, language, count(*) AS n_countries FROM e GROUP BY ALL
