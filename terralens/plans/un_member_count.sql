-- Reference SQL (DuckDB): rows of UN members.
SELECT count(officialName) AS UN_Members FROM country_data WHERE unNumber = TRUE
