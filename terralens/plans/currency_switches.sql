-- Reference SQL (DuckDB): records whose first currency differs from the last one their territory had.
WITH {{first_territories}},
known AS (SELECT *, lag(currencyCode) OVER (PARTITION BY territory_id ORDER BY fetched_at, run_id) AS previousCurrencyCode
          FROM territories WHERE currencyCode IS NOT NULL)
SELECT run_id, territory_id, officialName, currencyCode, previousCurrencyCode
FROM known WHERE currencyCode <> previousCurrencyCode
