-- Reference SQL (DuckDB): typed profile records from the decoded profile elements.
WITH {{decoded_elements}},
p AS (SELECT run_id, pos, element AS e FROM decoded WHERE feed = 'profile')
SELECT run_id, pos,
  CASE WHEN json_type(e, '$.name') = 'OBJECT' THEN {
    'common': CASE WHEN json_type(e, '$.name.common') = 'VARCHAR' THEN json_extract_string(e, '$.name.common') END,
    'official': CASE WHEN json_type(e, '$.name.official') = 'VARCHAR' THEN json_extract_string(e, '$.name.official') END} END AS name,
  CASE WHEN json_type(e, '$.independent') = 'BOOLEAN' THEN CAST(json_extract(e, '$.independent') AS BOOLEAN) END AS independent,
  CASE WHEN json_type(e, '$.unMember') = 'BOOLEAN' THEN CAST(json_extract(e, '$.unMember') AS BOOLEAN) END AS unMember,
  CASE WHEN json_type(e, '$.startOfWeek') = 'VARCHAR' THEN json_extract_string(e, '$.startOfWeek') END AS startOfWeek,
  CASE WHEN json_type(e, '$.currencies') = 'OBJECT' THEN list_transform(
    map_entries(CAST(json_extract(e, '$.currencies') AS MAP(VARCHAR, JSON))), lambda x: {
    'code': x.key,
    'name': CASE WHEN json_type(x.value, '$.name') = 'VARCHAR' THEN json_extract_string(x.value, '$.name') END,
    'symbol': CASE WHEN json_type(x.value, '$.symbol') = 'VARCHAR' THEN json_extract_string(x.value, '$.symbol') END}) END AS currencies,
  CASE WHEN json_type(e, '$.idd') = 'OBJECT' THEN {
    'root': CASE WHEN json_type(e, '$.idd.root') = 'VARCHAR' THEN json_extract_string(e, '$.idd.root') END,
    'suffixes': CASE WHEN json_type(e, '$.idd.suffixes') = 'ARRAY' THEN json_extract_string(e, '$.idd.suffixes[*]') END} END AS idd,
  CASE WHEN json_type(e, '$.capital') = 'ARRAY' THEN json_extract_string(e, '$.capital[*]') END AS capital,
  CASE WHEN json_type(e, '$.languages') = 'OBJECT' THEN list_transform(
    map_entries(CAST(json_extract(e, '$.languages') AS MAP(VARCHAR, JSON))), lambda x: {
    'code': x.key,
    'name': CASE WHEN json_type(x.value) = 'VARCHAR' THEN json_extract_string(x.value, '$') END}) END AS languages,
  CASE WHEN json_type(e, '$.region') = 'VARCHAR' THEN json_extract_string(e, '$.region') END AS region,
  CASE WHEN json_type(e, '$.subregion') = 'VARCHAR' THEN json_extract_string(e, '$.subregion') END AS subregion
FROM p
