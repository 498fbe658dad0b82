-- Reference SQL (DuckDB): each first-landed profile record as the fourteen profile columns, values carried.
WITH {{country_pairs}}
SELECT run_id, pos, startOfWeek, commonName, officialName, independent, unMember AS unNumber,
       cs.code AS currencyCode, cur.name AS currencyName, cs.symbol AS currencySymbol,
       iddRoot, iddSuffixes, capital, region, subregion, lang_carried AS languages
FROM profile_carried
