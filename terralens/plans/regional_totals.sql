-- Reference SQL (DuckDB): totals of the catalogue by subregion, by region and for the world.
WITH places AS ({{destination_catalogue}})
SELECT CASE WHEN grouping(region) = 1 THEN 'world' WHEN grouping(subregion) = 1 THEN 'region' ELSE 'subregion' END AS level,
       region, subregion, count(*) AS territories, CAST(sum(population) AS BIGINT) AS population,
       count(population) AS population_known, sum(area) AS area, count(area) AS area_known
FROM places GROUP BY ROLLUP (region, subregion)
