WITH ranked AS (
    SELECT *, count(*) OVER (PARTITION BY condition, population, share) AS tied,
        rank() OVER (PARTITION BY condition, population ORDER BY share) + (tied - 1) / 2 AS mid_rank
    FROM (${analysis_view})
    WHERE sample_type = 'PBMC' AND time_from_treatment_start > 0 AND share IS NOT NULL
), arms AS (
    SELECT condition, population, count(*) AS n, sum(tied * tied - 1) AS ties,
        avg(mid_rank) - (sum(count(*)) OVER (PARTITION BY condition, population) + 1) / 2 AS lift
    FROM ranked
    GROUP BY condition, population, treatment
), tests AS (
    SELECT condition, population, count(*) AS n_treatments, sum(n)::BIGINT AS n_samples,
        if(n_treatments > 1, 12 * sum(n * lift * lift) / (n_samples * (n_samples + 1))
            / nullif(1 - sum(ties) / (n_samples ** 3 - n_samples), 0), NULL) AS h_statistic,
        h_statistic AS chi_square, n_treatments - 1 AS freedom
    FROM arms
    GROUP BY condition, population
)
SELECT * EXCLUDE (chi_square, freedom), round_even(${chi_square_tail} * 10000, 0) / 10000 AS p_value
FROM tests
