SELECT (3 - grouping(project) - grouping(condition) - grouping(treatment))::BIGINT AS depth,
    project, condition, treatment, count(DISTINCT subject) AS n_subjects,
    count(DISTINCT "sample") AS n_samples, count(*) AS n_counts,
    coalesce(sum(count), 0)::BIGINT AS total_cells
FROM (${analysis_view})
GROUP BY ROLLUP (project, condition, treatment)
