-- Reference SQL (DuckDB): neighbours and the periods in which both used the same currency.
WITH places AS ({{destination_catalogue}}),
versions AS (SELECT * FROM ({{territory_history}}) WHERE valid_to IS NULL OR valid_to > valid_from),
marked AS (
  SELECT *, lag(currencyCode) OVER w AS former, row_number() OVER w AS n FROM versions WINDOW w AS (PARTITION BY territory_id ORDER BY version)),
uses AS (
  SELECT territory_id, currencyCode, valid_from AS a, lead(valid_from) OVER (PARTITION BY territory_id ORDER BY version) AS b
  FROM marked WHERE n = 1 OR currencyCode IS DISTINCT FROM former),
placed AS (SELECT u.*, p.region, p.subregion FROM uses u JOIN places p USING (territory_id) WHERE u.currencyCode IS NOT NULL)
SELECT x.territory_id AS territory_a, y.territory_id AS territory_b, x.currencyCode, greatest(x.a, y.a) AS shared_from,
       nullif(least(coalesce(x.b, 'infinity'), coalesce(y.b, 'infinity')), 'infinity') AS shared_to
FROM placed x JOIN placed y ON x.region = y.region AND x.subregion = y.subregion AND x.currencyCode = y.currencyCode
  AND x.territory_id < y.territory_id AND greatest(x.a, y.a) < least(coalesce(x.b, 'infinity'), coalesce(y.b, 'infinity'))
