-- Reference SQL (DuckDB): rows whose flat language text has a comma-split token equal to French.
SELECT count(officialName) AS No_French_Speaking_Country FROM country_data WHERE list_contains(string_split(languages, ','), 'French')
