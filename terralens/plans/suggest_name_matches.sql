-- Reference SQL (DuckDB): names of the other feed within two edits of each record that the name join drops.
WITH {{first_landed}},
names AS (
  SELECT run_id, 'profile' AS feed, pos, name.common AS commonName FROM profile_first
  UNION ALL SELECT run_id, 'geography', pos, name.common FROM geography_first),
spelled AS (SELECT *, nullif(trim(regexp_replace(lower(commonName), '[\t-\r ]+', ' ', 'g')), '') AS plain FROM names),
dropped AS (
  SELECT * FROM spelled a WHERE NOT EXISTS (
    SELECT 1 FROM names b WHERE b.run_id = a.run_id AND b.feed <> a.feed AND b.commonName IS NOT DISTINCT FROM a.commonName))
SELECT DISTINCT d.run_id, d.feed, d.pos, d.commonName, o.commonName AS suggestion,
       CAST(levenshtein(d.plain, o.plain) AS INTEGER) AS distance,
       NOT EXISTS (SELECT 1 FROM names n WHERE n.run_id = d.run_id AND n.feed = d.feed AND n.commonName = o.commonName) AS free
FROM dropped d JOIN (SELECT DISTINCT run_id, feed, commonName, plain FROM spelled) o
  ON o.run_id = d.run_id AND o.feed <> d.feed AND levenshtein(d.plain, o.plain) <= 2
