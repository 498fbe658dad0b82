-- Reference SQL (DuckDB): elements per run feed that hold a value of some type at some path.
WITH {{decoded_elements}},
found AS (
  SELECT DISTINCT run_id, feed, pos,
    regexp_replace(regexp_replace(regexp_replace(replace(t.fullkey, '"', ''), '^\$\.?', ''), '\[[0-9]+\]', '[]', 'g'),
                   '^(currencies|languages)\.[^.\[]*', '\1.*') AS path,
    CASE t.type WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
  FROM decoded d, json_tree(d.element) t)
SELECT run_id, feed, path, json_type, count(*) AS elements FROM found GROUP BY ALL
