-- Reference SQL (DuckDB): the two least populous rows of each continent text, ties kept.
SELECT continents, commonName, population FROM (SELECT continents, commonName, population, rank() OVER (PARTITION BY continents ORDER BY population ASC NULLS FIRST) AS r FROM country_data) WHERE r <= 2
