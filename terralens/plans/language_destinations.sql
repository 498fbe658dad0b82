-- Reference SQL (DuckDB): countries listing French at any position.
WITH b AS ({{build_countries}})
SELECT run_id, countryId, commonName, region, subregion, currencyName FROM b WHERE list_contains(languages, 'French')
