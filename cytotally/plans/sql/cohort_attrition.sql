WITH progress AS (
    SELECT sample_id, subject_id, unnest(generate_series(1, CASE
        WHEN sample_id NOT IN (SELECT "sample" FROM (${analysis_view})) THEN 1
        WHEN condition != 'melanoma' THEN 2
        WHEN treatment != 'miraclib' THEN 3
        WHEN sample_type != 'PBMC' THEN 4
        WHEN coalesce(response, '') NOT IN ('yes', 'no') THEN 5
        WHEN time_from_treatment_start != 0 THEN 6
        ELSE 7 END)) AS step_no
    FROM samples LEFT JOIN subjects USING (subject_id)
), steps AS (
    SELECT unnest(generate_series(1, 7)) AS step_no, unnest(['all', 'in_view', 'condition',
        'treatment', 'sample_type', 'response', 'baseline']) AS criterion
)
SELECT step_no, criterion, count(sample_id) AS n_samples, count(DISTINCT subject_id) AS n_subjects,
    coalesce(lag(count(sample_id)) OVER (ORDER BY step_no) - count(sample_id), 0) AS n_samples_lost
FROM steps LEFT JOIN progress USING (step_no)
GROUP BY step_no, criterion
