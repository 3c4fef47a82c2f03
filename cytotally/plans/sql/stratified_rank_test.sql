WITH observations AS (
    SELECT struct_pack(project, population) AS grp, response, percentage
    FROM (${assessed_view})
    WHERE percentage IS NOT NULL
), pooled AS (
    SELECT population, count(n) AS n_projects, coalesce(sum(n), 0)::BIGINT AS n_samples,
        sum((u_statistic - n_pairs / 2) / (n + 1))
            / nullif(sqrt(sum(u_variance / (n + 1) ** 2)), 0) AS z,
        z * z AS chi_square, 1 AS freedom
    FROM (${declared_populations})
    LEFT JOIN (SELECT * FROM (${mann_whitney}) WHERE n_pairs > 0) USING (population)
    GROUP BY population
)
SELECT * EXCLUDE (chi_square, freedom), round_even(${chi_square_tail} * 10000, 0) / 10000 AS p_value
FROM pooled
