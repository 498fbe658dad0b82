-- Reference SQL (DuckDB): rows per region and their share of all rows, half up to two places.
SELECT region, count(*) AS n_countries, CAST((count(*) * 20000 + t.n) // (2 * t.n) AS DOUBLE) / 100 AS pct FROM country_data, (SELECT count(*) AS n FROM country_data) t GROUP BY region, t.n
