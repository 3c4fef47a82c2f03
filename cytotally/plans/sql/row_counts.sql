SELECT 'projects' AS table_name, count(*) AS n_rows FROM projects
UNION ALL SELECT 'subjects', count(*) FROM subjects
UNION ALL SELECT 'samples', count(*) FROM samples
UNION ALL SELECT 'cell_populations', count(*) FROM cell_populations
UNION ALL SELECT 'cell_counts', count(*) FROM cell_counts
