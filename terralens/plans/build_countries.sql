-- Reference SQL (DuckDB): the typed country table of every run.
WITH {{country_pairs}}
SELECT run_id, startOfWeek, commonName, officialName, independent, unMember,
       cur.code AS currencyCode, cur.name AS currencyName, cur.symbol AS currencySymbol,
       coalesce(capital, []) AS capital, region, subregion,
       coalesce(list_transform(languageEntries, lambda x: x.name), []) AS languages,
       area, population, coalesce(continents, []) AS continents,
       list_transform(coalesce(iddSuffixes, []), lambda s: coalesce(iddRoot, '') || s) AS idd,
       countryId
FROM country_pairs
