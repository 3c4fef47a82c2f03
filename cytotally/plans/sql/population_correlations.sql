WITH complete AS (
    SELECT * FROM (${assessed_view}) JOIN (${declared_populations}) USING (population)
    WHERE n_counts = 5 AND total_count > 0
    QUALIFY count(*) OVER (PARTITION BY "sample") = 5
), ranked AS (
    SELECT *, (rank() OVER arm + count(*) OVER arm) / 2 AS mid_rank
    FROM complete
    WINDOW arm AS (PARTITION BY response, population ORDER BY share)
)
SELECT response, a.population AS population_a, b.population AS population_b, count(*) AS n_samples,
    nullif(corr(a.percentage, b.percentage), 'NaN') AS pearson,
    nullif(corr(a.mid_rank, b.mid_rank), 'NaN') AS spearman
FROM ranked AS a JOIN ranked AS b USING (response, "sample")
WHERE a.declared_no < b.declared_no
GROUP BY ALL
