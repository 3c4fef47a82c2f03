WITH orphans(relationship, missing_key) AS (
    SELECT 'subjects.project_id', project_id::VARCHAR
    FROM subjects ANTI JOIN projects USING (project_id)
    UNION ALL SELECT 'samples.subject_id', subject_id
    FROM samples ANTI JOIN subjects USING (subject_id)
    UNION ALL SELECT 'cell_counts.sample_id', sample_id
    FROM cell_counts ANTI JOIN samples USING (sample_id)
    UNION ALL SELECT 'cell_counts.population_id', population_id::VARCHAR
    FROM cell_counts ANTI JOIN cell_populations USING (population_id)
)
SELECT relationship, missing_key, count(*) AS n_rows FROM orphans GROUP BY ALL
