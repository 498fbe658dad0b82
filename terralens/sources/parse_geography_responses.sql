-- Reference SQL (DuckDB): typed geography records from the decoded geography elements.
WITH {{decoded_elements}},
g AS (SELECT run_id, pos, element AS e FROM decoded WHERE feed = 'geography')
SELECT run_id, pos,
  CASE WHEN json_type(e, '$.name') = 'OBJECT' THEN {
    'common': CASE WHEN json_type(e, '$.name.common') = 'VARCHAR' THEN json_extract_string(e, '$.name.common') END} END AS name,
  CASE WHEN json_type(e, '$.area') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.area') AS DOUBLE) END AS area,
  CASE WHEN json_type(e, '$.population') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.population') AS BIGINT) END AS population,
  CASE WHEN json_type(e, '$.continents') = 'ARRAY' THEN json_extract_string(e, '$.continents[*]') END AS continents
FROM g
