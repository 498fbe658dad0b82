-- Reference SQL (DuckDB): NULL count of every warehouse column.
UNPIVOT (SELECT count(*) FILTER (WHERE startOfWeek IS NULL) AS startOfWeek, count(*) FILTER (WHERE commonName IS NULL) AS commonName,
  count(*) FILTER (WHERE officialName IS NULL) AS officialName, count(*) FILTER (WHERE independent IS NULL) AS independent,
  count(*) FILTER (WHERE unNumber IS NULL) AS unNumber, count(*) FILTER (WHERE currencyCode IS NULL) AS currencyCode,
  count(*) FILTER (WHERE currencyName IS NULL) AS currencyName, count(*) FILTER (WHERE currencySymbol IS NULL) AS currencySymbol,
  count(*) FILTER (WHERE capital IS NULL) AS capital, count(*) FILTER (WHERE region IS NULL) AS region,
  count(*) FILTER (WHERE subregion IS NULL) AS subregion, count(*) FILTER (WHERE languages IS NULL) AS languages,
  count(*) FILTER (WHERE area IS NULL) AS area, count(*) FILTER (WHERE population IS NULL) AS population,
  count(*) FILTER (WHERE continents IS NULL) AS continents, count(*) FILTER (WHERE idd IS NULL) AS idd,
  count(*) FILTER (WHERE countryId IS NULL) AS countryId FROM country_data)
ON COLUMNS(*) INTO NAME column_name VALUE null_count
