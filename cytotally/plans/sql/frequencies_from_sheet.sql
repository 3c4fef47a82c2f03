WITH wide AS (${loadable_rows})
SELECT "sample", subject, project, condition, sex, response, treatment, sample_type,
    time_from_treatment_start, population, count, total_count, percentage
FROM (${wide_frequencies})
