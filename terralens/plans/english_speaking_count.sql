-- Reference SQL (DuckDB): rows whose flat language text has a comma-split token equal to English.
SELECT count(officialName) AS English_Speakers FROM country_data WHERE list_contains(string_split(languages, ','), 'English')
