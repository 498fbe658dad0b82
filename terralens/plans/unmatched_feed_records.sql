-- Reference SQL (DuckDB): first-landed records whose name has no partner in the other feed of the run.
WITH {{first_landed}}
SELECT run_id, 'profile' AS feed, pos, name.common AS commonName FROM profile_first p
WHERE NOT EXISTS (SELECT 1 FROM geography_first g
                  WHERE g.run_id = p.run_id AND g.name.common IS NOT DISTINCT FROM p.name.common)
UNION ALL
SELECT run_id, 'geography' AS feed, pos, name.common AS commonName FROM geography_first g
WHERE NOT EXISTS (SELECT 1 FROM profile_first p
                  WHERE g.run_id = p.run_id AND g.name.common IS NOT DISTINCT FROM p.name.common)
