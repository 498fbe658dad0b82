-- Reference SQL (DuckDB): per region: rows, members, non-members, non-independent.
SELECT region, count(*) AS n_rows, count(*) FILTER (WHERE unNumber = TRUE) AS un_members, count(*) FILTER (WHERE unNumber = FALSE) AS non_members, count(*) FILTER (WHERE independent = FALSE) AS not_independent FROM country_data GROUP BY region
