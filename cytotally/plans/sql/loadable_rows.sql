-- First valid rows of consistent subjects, with the response of the subject's first such row.
SELECT * REPLACE (first_value(response) OVER (PARTITION BY subject ORDER BY row_id) AS response)
FROM (${first_valid_rows})
QUALIFY greatest(
    count(DISTINCT (project, condition, age, sex)) OVER (PARTITION BY subject),
    count(DISTINCT response) OVER (PARTITION BY subject)) = 1
