-- Reference SQL (DuckDB): rows per region and subregion.
SELECT region, subregion, count(*) AS n_rows FROM country_data GROUP BY region, subregion
