-- Reference SQL (DuckDB): per run and feed, records, records landing over 24 hours late, largest delay in seconds.
WITH r AS (
  SELECT run_id, 'profile' AS feed, epoch_us(landed_at) - epoch_us(fetched_at) AS lag FROM profile_feed
  UNION ALL
  SELECT run_id, 'geography' AS feed, epoch_us(landed_at) - epoch_us(fetched_at) AS lag FROM geography_feed
)
SELECT run_id, feed, count(*) AS records, count(*) FILTER (WHERE lag > 86400000000) AS late_records,
       CAST(floor(max(lag) / 1000000) AS BIGINT) AS max_lag_seconds
FROM r GROUP BY run_id, feed
