-- Reference SQL (DuckDB): same-run name pairs of first-landed records, NULL matching NULL.
WITH {{first_landed}}
SELECT p.run_id, p.pos AS profile_pos, g.pos AS geography_pos, p.name.common AS commonName
FROM profile_first p JOIN geography_first g
  ON p.run_id = g.run_id AND p.name.common IS NOT DISTINCT FROM g.name.common
