-- Reference SQL (DuckDB): one row per full dialling code of each country.
WITH b AS ({{build_countries}})
SELECT run_id, countryId, commonName, CAST(i AS INTEGER) AS code_no, idd[i] AS code
FROM b, generate_series(1, len(b.idd)) AS t(i)
