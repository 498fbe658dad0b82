-- Reference SQL (DuckDB): one row per capital of each country.
WITH b AS ({{build_countries}})
SELECT run_id, countryId, commonName, CAST(i AS INTEGER) AS capital_no, capital[i] AS capital
FROM b, generate_series(1, len(b.capital)) AS t(i)
