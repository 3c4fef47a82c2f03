WITH visits AS (
    SELECT population, response, subject, time_from_treatment_start AS visit,
        ${exact_mean_share} AS mean_share
    FROM (${assessed_view})
    WHERE share IS NOT NULL
    GROUP BY ALL
), pairs AS (
    SELECT population, response, later.visit, later.mean_share - baseline.mean_share AS change
    FROM visits AS later JOIN visits AS baseline USING (population, response, subject)
    WHERE later.visit > 0 AND baseline.visit = 0
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY population, response, visit, abs(change)) AS tied,
        rank() OVER (PARTITION BY population, response, visit, change = 0 ORDER BY abs(change))
            + (tied - 1) / 2 AS mid_rank
    FROM pairs
), tests AS (
    SELECT population, response, visit AS time_from_treatment_start, count(*) AS n_pairs,
        count(*) FILTER (change != 0) AS n_nonzero, median(change::DOUBLE) AS median_change,
        coalesce(sum(mid_rank) FILTER (change > 0), 0) AS w_plus, 1 AS freedom,
        (w_plus - n_nonzero * (n_nonzero + 1) / 4) ** 2 / (
            n_nonzero * (n_nonzero + 1) * (2 * n_nonzero + 1) / 24
            - sum(tied * tied - 1) FILTER (change != 0) / 48) AS chi_square
    FROM ranked
    GROUP BY population, response, visit
)
SELECT * EXCLUDE (chi_square, freedom), round_even(${chi_square_tail} * 10000, 0) / 10000 AS p_value
FROM tests
