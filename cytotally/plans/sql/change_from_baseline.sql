SELECT "sample", subject, sample_type, time_from_treatment_start, population, percentage,
    avg(percentage) FILTER (time_from_treatment_start = 0)
        OVER (PARTITION BY subject, sample_type, population) AS baseline_percentage,
    percentage - baseline_percentage AS point_change,
    percentage / nullif(baseline_percentage, 0) AS fold_change
FROM (${analysis_view})
QUALIFY time_from_treatment_start > 0
