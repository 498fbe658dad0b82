-- Reference SQL (DuckDB): per run, display names added or removed since the previous run of the profile feed.
WITH {{first_landed}},
names AS (SELECT DISTINCT run_id, name.common AS commonName FROM profile_first),
runs AS (SELECT run_id, lag(run_id) OVER (ORDER BY first_fetch, run_id) AS previous_run_id
         FROM (SELECT run_id, min(fetched_at) AS first_fetch FROM profile_feed GROUP BY run_id))
SELECT r.run_id, r.previous_run_id, n.commonName, 'added' AS change
FROM runs r JOIN names n ON n.run_id = r.run_id
WHERE r.previous_run_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM names p WHERE p.run_id = r.previous_run_id AND p.commonName IS NOT DISTINCT FROM n.commonName)
UNION ALL
SELECT r.run_id, r.previous_run_id, p.commonName, 'removed' AS change
FROM runs r JOIN names p ON p.run_id = r.previous_run_id
WHERE NOT EXISTS (
  SELECT 1 FROM names n WHERE n.run_id = r.run_id AND n.commonName IS NOT DISTINCT FROM p.commonName)
