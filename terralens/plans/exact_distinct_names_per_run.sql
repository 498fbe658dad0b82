-- Reference SQL (DuckDB): exact distinct non-NULL display names per run and feed, the target of the approximate job.
SELECT run_id, 'profile' AS feed, count(DISTINCT name.common) AS approx_names FROM profile_feed GROUP BY run_id
UNION ALL
SELECT run_id, 'geography' AS feed, count(DISTINCT name.common) AS approx_names FROM geography_feed GROUP BY run_id
