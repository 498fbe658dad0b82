-- Reference SQL (DuckDB): the two largest rows by area of each continent text, ties kept.
SELECT continents, commonName, area FROM (SELECT continents, commonName, area, rank() OVER (PARTITION BY continents ORDER BY area DESC NULLS LAST) AS r FROM country_data) WHERE r <= 2
