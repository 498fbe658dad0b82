-- Reference SQL (DuckDB): distinct continent texts, NULL counting as one.
SELECT count(*) AS n_groups FROM (SELECT DISTINCT continents FROM country_data)
