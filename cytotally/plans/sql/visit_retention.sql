WITH followed AS (
    SELECT subject, coalesce(response, 'unknown') AS arm,
        list(DISTINCT time_from_treatment_start) AS visits
    FROM (${trial_view})
    WHERE time_from_treatment_start >= 0
    GROUP BY subject, response
    HAVING list_contains(visits, 0)
)
SELECT arm, visit AS time_from_treatment_start, count(*) AS n_baseline,
    count(*) FILTER (list_contains(visits, visit)) AS n_sampled,
    count(*) FILTER (NOT list_contains(visits, visit) AND list_max(visits) > visit) AS n_missed,
    count(*) FILTER (list_max(visits) < visit) AS n_dropped,
    (n_sampled + n_missed) / n_baseline AS retention
FROM followed JOIN (SELECT DISTINCT arm, unnest(visits) AS visit FROM followed) USING (arm)
GROUP BY arm, visit
