-- Reference SQL (DuckDB): per run, feed records, join rows and records the join drops on each side.
WITH {{first_landed}},
pc AS (SELECT run_id, name.common AS nm, count(*) AS n FROM profile_first GROUP BY ALL),
gc AS (SELECT run_id, name.common AS nm, count(*) AS n FROM geography_first GROUP BY ALL),
k AS (SELECT coalesce(pc.run_id, gc.run_id) AS run_id, coalesce(pc.n, 0) AS pn, coalesce(gc.n, 0) AS gn
      FROM pc FULL JOIN gc ON pc.run_id = gc.run_id AND pc.nm IS NOT DISTINCT FROM gc.nm)
SELECT run_id, CAST(sum(pn) AS BIGINT) AS profile_records, CAST(sum(gn) AS BIGINT) AS geography_records,
       CAST(sum(pn * gn) AS BIGINT) AS joined_rows,
       CAST(sum(CASE WHEN gn = 0 THEN pn ELSE 0 END) AS BIGINT) AS profile_unmatched,
       CAST(sum(CASE WHEN pn = 0 THEN gn ELSE 0 END) AS BIGINT) AS geography_unmatched
FROM k GROUP BY run_id
