-- Reference SQL (DuckDB): the five smallest rows by area, NULL first.
SELECT commonName, area FROM country_data ORDER BY area ASC NULLS FIRST, commonName COLLATE C ASC NULLS FIRST LIMIT 5
