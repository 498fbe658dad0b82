-- Reference SQL (DuckDB): rows per currency name and their share of all rows, half up to two places.
SELECT currencyName, count(*) AS n_rows, CAST((count(*) * 20000 + t.n) // (2 * t.n) AS DOUBLE) / 100 AS pct FROM country_data, (SELECT count(*) AS n FROM country_data) t GROUP BY currencyName, t.n
