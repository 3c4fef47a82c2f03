WITH cohort AS (
    SELECT population, response, "sample", least(floor(share), 99)::BIGINT AS bin_start
    FROM (${assessed_view})
    WHERE share IS NOT NULL
), bins AS (
    SELECT population, response, bin_start, count("sample") AS n
    FROM (
        SELECT *, unnest(range(100)) AS bin_start
        FROM (SELECT DISTINCT population, response FROM cohort)
    )
    LEFT JOIN cohort USING (population, response, bin_start)
    GROUP BY ALL
)
SELECT *, n / sum(n) OVER arm AS share,
    sum(n) OVER (arm ORDER BY bin_start) / sum(n) OVER arm AS cumulative_share
FROM bins
WINDOW arm AS (PARTITION BY population, response)
