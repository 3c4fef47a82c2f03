WITH outcomes(table_name, outcome, cells) AS (
    SELECT 'projects', 'kept', NULL::BIGINT FROM projects
    UNION ALL SELECT 'cell_populations', 'kept', NULL FROM cell_populations
    UNION ALL SELECT 'subjects', if(project_name IS NULL, 'no_project', 'kept'), NULL
    FROM subjects LEFT JOIN projects USING (project_id)
    UNION ALL SELECT 'samples', CASE WHEN sex IS NULL THEN 'no_subject'
        WHEN project_name IS NULL THEN 'no_project' ELSE 'kept' END, NULL
    FROM samples LEFT JOIN subjects USING (subject_id) LEFT JOIN projects USING (project_id)
    UNION ALL SELECT 'cell_counts', CASE WHEN treatment IS NULL THEN 'no_sample'
        WHEN sex IS NULL THEN 'no_subject' WHEN project_name IS NULL THEN 'no_project'
        WHEN population_name IS NULL THEN 'no_population' ELSE 'kept' END, "count"
    FROM cell_counts LEFT JOIN samples USING (sample_id) LEFT JOIN subjects USING (subject_id)
    LEFT JOIN projects USING (project_id) LEFT JOIN cell_populations USING (population_id)
)
SELECT table_name, outcome, count(*) AS n_rows, sum(cells)::BIGINT AS total_cells
FROM outcomes GROUP BY ALL
