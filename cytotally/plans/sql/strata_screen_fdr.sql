WITH observations AS (
    SELECT response, percentage,
        struct_pack(condition, treatment, sample_type, time_from_treatment_start, population) AS grp
    FROM (${analysis_view})
    WHERE response IN ('yes', 'no')
), family AS (
    SELECT *, p * count(p) OVER () / count(p) OVER (ORDER BY p) AS scaled FROM (${mann_whitney})
), adjusted AS (
    SELECT *, min(scaled) OVER (ORDER BY p DESC NULLS FIRST) AS q FROM family
)
SELECT condition, treatment, sample_type, time_from_treatment_start, population, n_responders,
    n_non_responders, round_even(p * 10000, 0) / 10000 AS p_value,
    round_even(q * 10000, 0) / 10000 AS q_value, coalesce(q < 0.05, false) AS discovery
FROM adjusted
