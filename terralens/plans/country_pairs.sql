-- Reference SQL (DuckDB): fragment. Numbered same-run name pairs with carried currency and language values.
{{first_landed}},
profile_walk AS (
  SELECT run_id, pos, startOfWeek, name.common AS commonName, name.official AS officialName,
         independent, unMember, idd.root AS iddRoot, idd.suffixes AS iddSuffixes, capital, region,
         subregion, languages AS languageEntries,
         CASE WHEN currencies[1].code IS NOT NULL AND currencies[1].code <> '' THEN currencies[1] END AS cur,
         CASE WHEN len(languages) > 0
              THEN array_to_string(list_transform(languages, lambda x: x.name), ', ') END AS lang
  FROM profile_first
),
profile_carried AS (
  SELECT *,
         last_value(CASE WHEN cur IS NOT NULL THEN {'code': cur.code, 'symbol': cur.symbol} END IGNORE NULLS)
           OVER (PARTITION BY run_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cs,
         last_value(lang IGNORE NULLS)
           OVER (PARTITION BY run_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lang_carried
  FROM profile_walk
),
country_pairs AS (
  SELECT p.*, g.pos AS g_pos, g.area, g.population, g.continents,
         row_number() OVER (PARTITION BY p.run_id ORDER BY p.pos, g.pos) AS countryId
  FROM profile_carried p JOIN geography_first g
    ON p.run_id = g.run_id AND p.commonName IS NOT DISTINCT FROM g.name.common
)
