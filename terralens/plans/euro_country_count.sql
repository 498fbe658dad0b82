-- Reference SQL (DuckDB): rows whose first currency is the euro.
SELECT count(officialName) AS Euro_Country FROM country_data WHERE currencyName = 'Euro'
