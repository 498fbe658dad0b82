-- Reference SQL (DuckDB): per run and position, the first delivery and the number of deliveries.
SELECT run_id, pos, arg_min(record_id, (landed_at, record_id)) AS record_id, min(landed_at) AS landed_at,
       count(*) AS deliveries
FROM profile_feed GROUP BY run_id, pos
