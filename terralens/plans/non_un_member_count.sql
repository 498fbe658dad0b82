-- Reference SQL (DuckDB): rows of non-members.
SELECT count(officialName) AS Non_UN_Members FROM country_data WHERE unNumber = FALSE
