-- The analysis view once for each saved cohort that a row matches.
SELECT cohort_name, v.*
FROM (${analysis_view}) AS v
JOIN cohort_specs
    ON (coalesce(len(project_names), 0) = 0 OR list_contains(project_names, project))
    AND (coalesce(len(conditions), 0) = 0 OR list_contains(conditions, condition))
    AND (coalesce(len(sexes), 0) = 0 OR list_contains(sexes, sex))
    AND (coalesce(len(responses), 0) = 0 OR list_contains(responses, response))
    AND (coalesce(len(treatments), 0) = 0 OR list_contains(treatments, treatment))
    AND (coalesce(len(sample_types), 0) = 0 OR list_contains(sample_types, sample_type))
    AND (coalesce(len(times), 0) = 0 OR list_contains(times, time_from_treatment_start))
