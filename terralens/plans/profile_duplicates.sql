-- Reference SQL (DuckDB): rows minus distinct values of every warehouse column, NULL counting as a value.
UNPIVOT (SELECT
  count(*) - count(DISTINCT startOfWeek) - coalesce(max(CASE WHEN startOfWeek IS NULL THEN 1 ELSE 0 END), 0) AS startOfWeek,
  count(*) - count(DISTINCT commonName) - coalesce(max(CASE WHEN commonName IS NULL THEN 1 ELSE 0 END), 0) AS commonName,
  count(*) - count(DISTINCT officialName) - coalesce(max(CASE WHEN officialName IS NULL THEN 1 ELSE 0 END), 0) AS officialName,
  count(*) - count(DISTINCT independent) - coalesce(max(CASE WHEN independent IS NULL THEN 1 ELSE 0 END), 0) AS independent,
  count(*) - count(DISTINCT unNumber) - coalesce(max(CASE WHEN unNumber IS NULL THEN 1 ELSE 0 END), 0) AS unNumber,
  count(*) - count(DISTINCT currencyCode) - coalesce(max(CASE WHEN currencyCode IS NULL THEN 1 ELSE 0 END), 0) AS currencyCode,
  count(*) - count(DISTINCT currencyName) - coalesce(max(CASE WHEN currencyName IS NULL THEN 1 ELSE 0 END), 0) AS currencyName,
  count(*) - count(DISTINCT currencySymbol) - coalesce(max(CASE WHEN currencySymbol IS NULL THEN 1 ELSE 0 END), 0) AS currencySymbol,
  count(*) - count(DISTINCT capital) - coalesce(max(CASE WHEN capital IS NULL THEN 1 ELSE 0 END), 0) AS capital,
  count(*) - count(DISTINCT region) - coalesce(max(CASE WHEN region IS NULL THEN 1 ELSE 0 END), 0) AS region,
  count(*) - count(DISTINCT subregion) - coalesce(max(CASE WHEN subregion IS NULL THEN 1 ELSE 0 END), 0) AS subregion,
  count(*) - count(DISTINCT languages) - coalesce(max(CASE WHEN languages IS NULL THEN 1 ELSE 0 END), 0) AS languages,
  count(*) - count(DISTINCT area) - coalesce(max(CASE WHEN area IS NULL THEN 1 ELSE 0 END), 0) AS area,
  count(*) - count(DISTINCT population) - coalesce(max(CASE WHEN population IS NULL THEN 1 ELSE 0 END), 0) AS population,
  count(*) - count(DISTINCT continents) - coalesce(max(CASE WHEN continents IS NULL THEN 1 ELSE 0 END), 0) AS continents,
  count(*) - count(DISTINCT idd) - coalesce(max(CASE WHEN idd IS NULL THEN 1 ELSE 0 END), 0) AS idd,
  count(*) - count(DISTINCT countryId) - coalesce(max(CASE WHEN countryId IS NULL THEN 1 ELSE 0 END), 0) AS countryId
FROM country_data)
ON COLUMNS(*) INTO NAME column_name VALUE duplicate_count
