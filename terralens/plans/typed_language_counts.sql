-- Reference SQL (DuckDB): per run, named countries listing English, French, or several languages anywhere.
WITH b AS ({{build_countries}})
SELECT run_id,
       count(*) FILTER (WHERE officialName IS NOT NULL AND list_contains(languages, 'English')) AS english,
       count(*) FILTER (WHERE officialName IS NOT NULL AND list_contains(languages, 'French')) AS french,
       count(*) FILTER (WHERE officialName IS NOT NULL AND len(languages) > 1) AS multilingual
FROM b GROUP BY run_id
