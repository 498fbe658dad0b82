-- Reference SQL (DuckDB): rows whose flat language text names two or more languages.
SELECT count(officialName) AS Multilingual_Countries FROM country_data WHERE len(string_split(languages, ',')) > 1
