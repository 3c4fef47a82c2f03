WITH shares AS (
    SELECT * FROM (${analysis_view}) WHERE share IS NOT NULL
), donors AS (
    SELECT sample_type, population, ${exact_mean_share} AS mean_share
    FROM shares
    WHERE condition = 'healthy'
    GROUP BY sample_type, population, subject
), sorted AS (
    SELECT sample_type, population, list(mean_share ORDER BY mean_share) AS xs, count(*) AS n,
        (n - 1) // 40 AS skipped, ((n - 1) % 40)::INTEGER * 0.025 AS part
    FROM donors
    GROUP BY sample_type, population
), ranges AS (
    SELECT sample_type, population, n AS n_reference,
        xs[skipped + 1] * (1 - part) + coalesce(xs[skipped + 2], 0) * part AS low,
        xs[n - skipped] * (1 - part) + coalesce(xs[n - skipped - 1], 0) * part AS high
    FROM sorted
)
SELECT "sample", subject, sample_type, population, percentage, low::DOUBLE AS range_low,
    high::DOUBLE AS range_high, n_reference, if(share < low, 'low', 'high') AS side
FROM shares JOIN ranges USING (sample_type, population)
WHERE condition != 'healthy' AND share NOT BETWEEN low AND high
