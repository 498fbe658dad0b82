-- Reference SQL (DuckDB): names carried by two or more first-landed records of a run and feed.
WITH {{first_landed}},
names AS (SELECT run_id, 'profile' AS feed, name.common AS commonName FROM profile_first
          UNION ALL SELECT run_id, 'geography' AS feed, name.common AS commonName FROM geography_first)
SELECT run_id, feed, commonName, count(*) AS n_records FROM names GROUP BY ALL HAVING count(*) >= 2
