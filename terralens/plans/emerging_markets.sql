-- Reference SQL (DuckDB): territories by yearly population growth, and since when newly independent ones have been so.
WITH {{first_territories}},
ends AS (
  SELECT territory_id, arg_max(coalesce(officialName, chr(0)), (fetched_at, run_id)) AS officialName,
    arg_min(population, (fetched_at, run_id)) FILTER (WHERE population IS NOT NULL) AS first_population,
    arg_max(population, (fetched_at, run_id)) FILTER (WHERE population IS NOT NULL) AS last_population,
    min(fetched_at) FILTER (WHERE population IS NOT NULL) AS t0, max(fetched_at) FILTER (WHERE population IS NOT NULL) AS t1,
    arg_max(independent, (fetched_at, run_id)) FILTER (WHERE independent IS NOT NULL) AS last_flag,
    max((fetched_at, run_id)) FILTER (WHERE NOT independent) AS last_false
  FROM territories GROUP BY territory_id),
grown AS (
  SELECT *, CASE WHEN first_population <> 0 AND t1 > t0 THEN (last_population - first_population) / first_population::DOUBLE
                 / ((epoch_us(t1) - epoch_us(t0)) / (365 * 86400e6)) END AS yearly_growth FROM ends)
SELECT territory_id, nullif(officialName, chr(0)) AS officialName, first_population, last_population, yearly_growth,
       CASE WHEN yearly_growth IS NOT NULL THEN rank() OVER (ORDER BY yearly_growth DESC NULLS LAST) END AS rank,
       CASE WHEN last_flag THEN (SELECT min(t.fetched_at) FROM territories t WHERE t.territory_id = g.territory_id AND t.independent
                                 AND (t.fetched_at, t.run_id) > g.last_false) END AS independent_since
FROM grown g
