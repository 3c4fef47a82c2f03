WITH cells(column_name, value) AS (
    SELECT 'projects.' || name, value FROM (SELECT COLUMNS(*)::VARCHAR FROM projects)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'subjects.' || name, value FROM (SELECT COLUMNS(*)::VARCHAR FROM subjects)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'samples.' || name, value FROM (SELECT COLUMNS(*)::VARCHAR FROM samples)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'cell_populations.' || name, value
        FROM (SELECT COLUMNS(*)::VARCHAR FROM cell_populations)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'cell_counts.' || name, value
        FROM (SELECT COLUMNS(*)::VARCHAR FROM cell_counts)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
), names AS (
    SELECT table_name || '.' || column_name AS column_name FROM information_schema.columns
    WHERE table_name IN ('projects', 'subjects', 'samples', 'cell_populations', 'cell_counts')
)
SELECT names.column_name, count(cells.column_name) AS n_rows,
    count(*) FILTER (value IS NULL AND cells.column_name != 'subjects.response') AS n_missing,
    count(*) FILTER (CASE names.column_name
        WHEN 'subjects.sex' THEN value NOT IN ('M', 'F')
        WHEN 'subjects.response' THEN value NOT IN ('yes', 'no')
        WHEN 'subjects.age' THEN value LIKE '-%'
        WHEN 'cell_counts.count' THEN value LIKE '-%' END) AS n_not_allowed,
    n_missing + n_not_allowed = 0 AS passed
FROM names LEFT JOIN cells ON names.column_name = cells.column_name
GROUP BY names.column_name
