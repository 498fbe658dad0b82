-- Reference SQL (DuckDB): destinations by the number of preferences that their best record meets.
WITH scored AS (
  SELECT commonName, officialName, max(
    coalesce(list_contains(list_transform(string_split(languages, ','), lambda x: trim(x)), 'French'), FALSE)::BIGINT
    + coalesce(region = 'Europe', FALSE)::BIGINT + coalesce(currencyName = 'Euro', FALSE)::BIGINT
    + coalesce(population BETWEEN 100000 AND 10000000, FALSE)::BIGINT + coalesce(independent, FALSE)::BIGINT) AS score
  FROM country_data GROUP BY ALL)
SELECT commonName, officialName, score, rank() OVER (ORDER BY score DESC) AS rank FROM scored
