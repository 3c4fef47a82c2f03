SELECT population, response, time_from_treatment_start, count(*) AS n_samples,
    count(DISTINCT subject) AS n_subjects, avg(percentage) AS mean_percentage,
    stddev_samp(percentage) AS sd_percentage, quantile_cont(percentage, 0.25) AS q1,
    quantile_cont(percentage, 0.5) AS median, quantile_cont(percentage, 0.75) AS q3
FROM (${assessed_view})
WHERE percentage IS NOT NULL
GROUP BY ALL
