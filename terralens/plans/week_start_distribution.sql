-- Reference SQL (DuckDB): rows per start-of-week value.
SELECT startOfWeek, count(*) AS n_rows FROM country_data GROUP BY startOfWeek
