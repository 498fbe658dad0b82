-- Reference SQL (DuckDB): the flat 17-column country table of every run.
WITH {{country_pairs}},
rendered AS (
  SELECT *,
    trim(trim(array_to_string(list_transform(capital, lambda x: {{quoted_element}}), ', '), ''''), '"') AS capital_text,
    trim(array_to_string(list_transform(continents, lambda x: {{quoted_element}}), ', '), '''') AS continents_text,
    iddRoot || trim(array_to_string(list_transform(iddSuffixes, lambda x: {{quoted_element}}), ', '), '''') AS idd_text
  FROM country_pairs
)
SELECT run_id, startOfWeek, commonName, officialName, independent, unMember AS unNumber,
       cs.code AS currencyCode, cur.name AS currencyName, cs.symbol AS currencySymbol,
       capital_text AS capital, region, subregion, lang_carried AS languages, area, population,
       continents_text AS continents, idd_text AS idd, countryId
FROM rendered
