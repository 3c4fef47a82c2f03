WITH incoming AS (${valid_rows}), entries(key_name, value) AS (
    SELECT 'projects.project_id', project_id::VARCHAR FROM projects
    UNION ALL SELECT 'projects.project_name', project_name FROM projects
    UNION ALL SELECT 'subjects.subject_id', subject_id FROM subjects
    UNION ALL SELECT DISTINCT 'subjects.subject_id', subject FROM incoming
    UNION ALL SELECT 'samples.sample_id', sample_id FROM samples
    UNION ALL SELECT 'samples.sample_id', "sample" FROM incoming
    UNION ALL SELECT 'cell_populations.population_id', population_id::VARCHAR FROM cell_populations
    UNION ALL SELECT 'cell_populations.population_name', population_name FROM cell_populations
    UNION ALL SELECT 'cell_counts.sample_id+population_id', population_id || ':' || sample_id
        FROM cell_counts
    UNION ALL SELECT 'cell_counts.sample_id+population_id', population_id || ':' || "sample"
        FROM (WITH wide AS (FROM incoming) ${wide_frequencies})
        JOIN cell_populations ON population_name = population
), names AS (
    SELECT unnest(['projects.project_id', 'projects.project_name', 'subjects.subject_id',
        'samples.sample_id', 'cell_populations.population_id', 'cell_populations.population_name',
        'cell_counts.sample_id+population_id']) AS key_name
)
SELECT key_name, coalesce(sum(n), 0)::BIGINT AS n_rows, count(*) FILTER (n > 1) AS n_repeated_keys,
    n_rows - count(n) AS n_surplus_rows, n_surplus_rows = 0 AS passed
FROM names
LEFT JOIN (SELECT key_name, count(*) AS n FROM entries GROUP BY key_name, value) USING (key_name)
GROUP BY key_name
