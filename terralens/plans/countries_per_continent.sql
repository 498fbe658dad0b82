-- Reference SQL (DuckDB): named rows per continent text, NULL first, in byte order.
SELECT continents, count(commonName) AS No_of_Countries FROM country_data GROUP BY continents ORDER BY continents COLLATE C ASC NULLS FIRST
