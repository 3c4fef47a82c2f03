WITH roster AS (${baseline_cohort})
SELECT *, if(section = 'samples_per_project',
    row_number() OVER (PARTITION BY section ORDER BY label),
    row_number() OVER (PARTITION BY section ORDER BY n DESC, label)) AS sort_position
FROM (${enrolment_counts})
