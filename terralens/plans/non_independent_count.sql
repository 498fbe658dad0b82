-- Reference SQL (DuckDB): rows of territories that are not independent.
SELECT count(officialName) AS Non_Independent FROM country_data WHERE independent = FALSE
