-- Reference SQL (DuckDB): each first-landed geography record.
WITH {{first_landed}}
SELECT run_id, pos, name.common AS nameCommon, area, population, continents FROM geography_first
