-- Reference SQL (DuckDB): fragment. First-landed keyed records, one per run and territory.
territories AS (
  SELECT run_id, territory_id, fetched_at, name.common AS commonName, name.official AS officialName, independent,
         nullif(currencies[1].code, '') AS currencyCode, population
  FROM (SELECT *, row_number() OVER (PARTITION BY run_id, territory_id ORDER BY landed_at, record_id) AS rn
        FROM territory_feed) WHERE rn = 1
)
