WITH numbered AS (
    SELECT *, row_number() OVER (
            PARTITION BY subject_id ORDER BY time_from_treatment_start, sample_id) AS turn,
        row_number() OVER (
            PARTITION BY subject_id, treatment ORDER BY time_from_treatment_start, sample_id
        ) AS dose
    FROM samples
)
SELECT subject_id, row_number() OVER episodes AS episode_no, treatment,
    min(time_from_treatment_start) AS first_time, max(time_from_treatment_start) AS last_time,
    count(*) AS n_samples, lag(treatment) OVER episodes AS previous_treatment
FROM numbered
GROUP BY subject_id, treatment, turn - dose
WINDOW episodes AS (PARTITION BY subject_id ORDER BY min(turn))
