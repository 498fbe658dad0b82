-- Reference SQL (DuckDB): one row per distinct record without the row id, with its copies.
SELECT startOfWeek, commonName, officialName, independent, unNumber, currencyCode, currencyName, currencySymbol, capital, region, subregion, languages, area, population, continents, idd, count(*) AS n_rows FROM country_data GROUP BY ALL
