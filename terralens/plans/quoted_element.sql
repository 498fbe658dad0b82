-- Reference SQL (DuckDB): fragment. List element x in quotes, backslashes doubled.
CASE WHEN contains(x, '''') AND contains(x, '"') THEN '''' || replace(replace(x, '\', '\\'), '''', '\''') || ''''
     WHEN contains(x, '''') THEN '"' || replace(x, '\', '\\') || '"'
     ELSE '''' || replace(x, '\', '\\') || '''' END
