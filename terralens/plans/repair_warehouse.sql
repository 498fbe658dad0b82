-- Reference SQL (DuckDB): distinct warehouse records with real lists and no currency of another record.
WITH repaired AS (
  SELECT startOfWeek, commonName, officialName, independent, unNumber AS unMember,
    CASE WHEN currencyName IS NOT NULL THEN currencyCode END AS currencyCode, currencyName,
    CASE WHEN currencyName IS NOT NULL THEN currencySymbol END AS currencySymbol,
    CASE WHEN capital = '' THEN [] ELSE list_transform(regexp_split_to_array(trim(capital, '"'), '[''"], [''"]'),
      lambda x: regexp_replace(x, '\\([\\''])', '\1', 'g')) END AS capital, region, subregion,
    CASE WHEN languages = '' THEN [] ELSE string_split(languages, ', ') END AS languages, area, population,
    CASE WHEN continents = '' THEN [] ELSE list_transform(regexp_split_to_array(trim(continents, '"'), '[''"], [''"]'),
      lambda x: regexp_replace(x, '\\([\\''])', '\1', 'g')) END AS continents, idd
  FROM country_data)
SELECT *, count(*) AS n_rows FROM repaired GROUP BY ALL
