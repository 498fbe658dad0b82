-- Reference SQL (DuckDB): per run, flat rows and rows showing carried or missing currency and language values.
WITH {{country_pairs}}
SELECT run_id, count(*) AS n_rows,
       count(*) FILTER (WHERE cur IS NULL AND cs.code IS NOT NULL) AS currency_carried,
       count(*) FILTER (WHERE (languageEntries IS NULL OR len(languageEntries) = 0) AND lang_carried IS NOT NULL) AS languages_carried,
       count(*) FILTER (WHERE cur IS NULL AND cs.code IS NULL) AS currency_missing
FROM country_pairs GROUP BY run_id
