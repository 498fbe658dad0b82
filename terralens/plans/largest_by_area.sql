-- Reference SQL (DuckDB): the five largest rows by area.
SELECT commonName, area FROM country_data ORDER BY area DESC NULLS LAST, commonName COLLATE C ASC NULLS FIRST LIMIT 5
