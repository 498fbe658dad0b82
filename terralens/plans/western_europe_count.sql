-- Reference SQL (DuckDB): rows in Western Europe, counted by row id.
SELECT count(countryId) AS countryInWesternEurope FROM country_data WHERE subregion = 'Western Europe'
