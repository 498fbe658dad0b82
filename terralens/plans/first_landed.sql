-- Reference SQL (DuckDB): fragment. First-landed profile and geography records, one per run and position.
profile_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, pos ORDER BY landed_at, record_id) AS rn
    FROM profile_feed) WHERE rn = 1
),
geography_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, pos ORDER BY landed_at, record_id) AS rn
    FROM geography_feed) WHERE rn = 1
)
