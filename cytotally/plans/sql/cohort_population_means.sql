SELECT cohort_name, population, count("sample") AS n_samples, count(DISTINCT subject) AS n_subjects,
    round_even(sum(count) / count(count) * 100, 0) / 100 AS mean_count,
    avg(percentage) AS mean_percentage
FROM (${cohort_populations})
LEFT JOIN (${saved_cohort_view}) USING (cohort_name, population)
GROUP BY cohort_name, population
