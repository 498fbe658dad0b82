-- Reference SQL (DuckDB): exact distinct non-NULL values of every warehouse column, the target of the approximate job.
UNPIVOT (SELECT
  count(DISTINCT startOfWeek) AS startOfWeek,
  count(DISTINCT commonName) AS commonName,
  count(DISTINCT officialName) AS officialName,
  count(DISTINCT independent) AS independent,
  count(DISTINCT unNumber) AS unNumber,
  count(DISTINCT currencyCode) AS currencyCode,
  count(DISTINCT currencyName) AS currencyName,
  count(DISTINCT currencySymbol) AS currencySymbol,
  count(DISTINCT capital) AS capital,
  count(DISTINCT region) AS region,
  count(DISTINCT subregion) AS subregion,
  count(DISTINCT languages) AS languages,
  count(DISTINCT area) AS area,
  count(DISTINCT population) AS population,
  count(DISTINCT continents) AS continents,
  count(DISTINCT idd) AS idd,
  count(DISTINCT countryId) AS countryId
FROM country_data)
ON COLUMNS(*) INTO NAME column_name VALUE approx_distinct
