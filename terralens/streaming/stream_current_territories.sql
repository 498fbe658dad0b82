-- Reference SQL (DuckDB): each territory's record with the latest fetch time, then the largest run.
WITH {{first_territories}}
SELECT territory_id, run_id, fetched_at, commonName, officialName, independent, currencyCode, population
FROM territories
QUALIFY row_number() OVER (PARTITION BY territory_id ORDER BY fetched_at DESC, run_id DESC) = 1
