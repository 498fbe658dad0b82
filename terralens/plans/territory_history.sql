-- Reference SQL (DuckDB): periods in which a territory's names, independence and first currency stayed the same.
WITH {{first_territories}},
steps AS (
  SELECT *, row_number() OVER w AS n, lag(commonName) OVER w AS c, lag(officialName) OVER w AS o,
         lag(independent) OVER w AS i, lag(currencyCode) OVER w AS m
  FROM territories WINDOW w AS (PARTITION BY territory_id ORDER BY fetched_at, run_id)),
starts AS (
  SELECT * FROM steps WHERE n = 1 OR commonName IS DISTINCT FROM c OR officialName IS DISTINCT FROM o
    OR independent IS DISTINCT FROM i OR currencyCode IS DISTINCT FROM m)
SELECT territory_id, row_number() OVER w AS version, commonName, officialName, independent, currencyCode,
       fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY territory_id ORDER BY fetched_at, run_id)
