-- Reference SQL (DuckDB): population per run and territory, and its change since the last known figure.
WITH {{first_territories}}
SELECT run_id, territory_id, officialName, population,
       population - last_value(population IGNORE NULLS) OVER (PARTITION BY territory_id ORDER BY fetched_at, run_id
                                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS change
FROM territories
