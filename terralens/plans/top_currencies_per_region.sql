-- Reference SQL (DuckDB): the two most used currency names per region, ties cut by name.
SELECT region, currencyName, n_countries FROM (SELECT region, currencyName, count(*) AS n_countries, row_number() OVER (PARTITION BY region ORDER BY count(*) DESC, currencyName COLLATE C ASC) AS r FROM country_data WHERE currencyName IS NOT NULL GROUP BY region, currencyName) WHERE r <= 2
