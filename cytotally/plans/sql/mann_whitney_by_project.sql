WITH observations AS (
    SELECT struct_pack(project, population) AS grp, response, percentage FROM (${assessed_view})
)
SELECT project, population, n_responders, n_non_responders, u_statistic, method,
    round_even(p * 10000, 0) / 10000 AS p_value
FROM (${mann_whitney})
