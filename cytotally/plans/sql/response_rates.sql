WITH rates AS (
    SELECT condition, treatment, count(DISTINCT subject_id) AS n_subjects,
        count(DISTINCT subject_id) FILTER (response IN ('yes', 'no')) AS n_assessed,
        count(DISTINCT subject_id) FILTER (response = 'yes') AS n_responders,
        n_responders / nullif(n_assessed, 0) AS response_rate,
        1.96 ** 2 / nullif(n_assessed, 0) AS pull,
        sqrt(pull * response_rate * (1 - response_rate) + pull ** 2 / 4) AS spread
    FROM samples JOIN subjects USING (subject_id)
    GROUP BY condition, treatment
)
SELECT * EXCLUDE (pull, spread),
    abs(response_rate + pull / 2 - spread) / (1 + pull) AS rate_low,
    (response_rate + pull / 2 + spread) / (1 + pull) AS rate_high
FROM rates
