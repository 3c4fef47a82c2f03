WITH wide AS (
    SELECT * FROM (${first_valid_rows}) WHERE condition = 'healthy'
), histories AS (
    SELECT *, list(percentage) OVER (PARTITION BY subject, sample_type, population
        ORDER BY row_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS history
    FROM (${wide_frequencies})
    WHERE total_count > 0
)
SELECT row_id, subject, sample_type, population, percentage, list_avg(history) AS prior_mean,
    list_stddev_samp(history) AS prior_sd,
    if(list_unique(history) > 1, (percentage - prior_mean) / prior_sd, NULL) AS z,
    coalesce(abs(z) > 3, false) AS out_of_control
FROM histories
WHERE len(history) = 20
