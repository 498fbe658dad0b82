-- Reference SQL (DuckDB): rows whose week does not start on exactly monday.
SELECT count(officialName) AS startOfWeek FROM country_data WHERE startOfWeek <> 'monday'
