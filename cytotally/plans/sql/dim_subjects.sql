SELECT subject AS subject_id, dense_rank() OVER (ORDER BY project) AS project_id,
    project AS project_name, condition, age, sex, response, row_id AS first_row_id,
    count(*) OVER (PARTITION BY subject) AS n_rows
FROM (${valid_rows})
QUALIFY row_id = min(row_id) OVER (PARTITION BY subject)
