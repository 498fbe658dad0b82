-- Reference SQL (DuckDB): countries spanning more than one continent.
WITH b AS ({{build_countries}})
SELECT run_id, countryId, commonName, CAST(len(continents) AS INTEGER) AS n_continents,
       array_to_string(continents, ', ') AS continents
FROM b WHERE len(continents) > 1
