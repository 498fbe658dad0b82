-- Reference SQL (DuckDB): one row per decoded element and required path it lacks.
WITH {{decoded_elements}}
SELECT run_id, feed, pos, 'name' AS missing_path FROM decoded WHERE feed = 'profile' AND json_type(element) = 'OBJECT' AND NOT list_contains(json_keys(element), 'name')
UNION ALL
SELECT run_id, feed, pos, 'name.common' AS missing_path FROM decoded WHERE feed = 'profile' AND json_type(element, '$.name') = 'OBJECT' AND NOT list_contains(json_keys(element, '$.name'), 'common')
UNION ALL
SELECT run_id, feed, pos, 'name.official' AS missing_path FROM decoded WHERE feed = 'profile' AND json_type(element, '$.name') = 'OBJECT' AND NOT list_contains(json_keys(element, '$.name'), 'official')
UNION ALL
SELECT run_id, feed, pos, 'independent' AS missing_path FROM decoded WHERE feed = 'profile' AND json_type(element) = 'OBJECT' AND NOT list_contains(json_keys(element), 'independent')
UNION ALL
SELECT run_id, feed, pos, 'unMember' AS missing_path FROM decoded WHERE feed = 'profile' AND json_type(element) = 'OBJECT' AND NOT list_contains(json_keys(element), 'unMember')
UNION ALL
SELECT run_id, feed, pos, 'startOfWeek' AS missing_path FROM decoded WHERE feed = 'profile' AND json_type(element) = 'OBJECT' AND NOT list_contains(json_keys(element), 'startOfWeek')
UNION ALL
SELECT run_id, feed, pos, 'idd' AS missing_path FROM decoded WHERE feed = 'profile' AND json_type(element) = 'OBJECT' AND NOT list_contains(json_keys(element), 'idd')
UNION ALL
SELECT run_id, feed, pos, 'idd.root' AS missing_path FROM decoded WHERE feed = 'profile' AND json_type(element, '$.idd') = 'OBJECT' AND NOT list_contains(json_keys(element, '$.idd'), 'root')
UNION ALL
SELECT run_id, feed, pos, 'idd.suffixes' AS missing_path FROM decoded WHERE feed = 'profile' AND json_type(element, '$.idd') = 'OBJECT' AND NOT list_contains(json_keys(element, '$.idd'), 'suffixes')
UNION ALL
SELECT run_id, feed, pos, 'capital' AS missing_path FROM decoded WHERE feed = 'profile' AND json_type(element) = 'OBJECT' AND NOT list_contains(json_keys(element), 'capital')
UNION ALL
SELECT run_id, feed, pos, 'region' AS missing_path FROM decoded WHERE feed = 'profile' AND json_type(element) = 'OBJECT' AND NOT list_contains(json_keys(element), 'region')
UNION ALL
SELECT run_id, feed, pos, 'subregion' AS missing_path FROM decoded WHERE feed = 'profile' AND json_type(element) = 'OBJECT' AND NOT list_contains(json_keys(element), 'subregion')
UNION ALL
SELECT run_id, feed, pos, 'name' AS missing_path FROM decoded WHERE feed = 'geography' AND json_type(element) = 'OBJECT' AND NOT list_contains(json_keys(element), 'name')
UNION ALL
SELECT run_id, feed, pos, 'name.common' AS missing_path FROM decoded WHERE feed = 'geography' AND json_type(element, '$.name') = 'OBJECT' AND NOT list_contains(json_keys(element, '$.name'), 'common')
UNION ALL
SELECT run_id, feed, pos, 'area' AS missing_path FROM decoded WHERE feed = 'geography' AND json_type(element) = 'OBJECT' AND NOT list_contains(json_keys(element), 'area')
UNION ALL
SELECT run_id, feed, pos, 'population' AS missing_path FROM decoded WHERE feed = 'geography' AND json_type(element) = 'OBJECT' AND NOT list_contains(json_keys(element), 'population')
UNION ALL
SELECT run_id, feed, pos, 'continents' AS missing_path FROM decoded WHERE feed = 'geography' AND json_type(element) = 'OBJECT' AND NOT list_contains(json_keys(element), 'continents')
