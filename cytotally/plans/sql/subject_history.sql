WITH states AS (
    SELECT *, [project, condition, age::VARCHAR, sex, response] AS state,
        state IS DISTINCT FROM lag(state) OVER (PARTITION BY subject ORDER BY row_id) AS is_new
    FROM (${valid_rows})
), versions AS (
    SELECT subject, version_no, project, condition, age, sex, response, count(*) AS n_rows,
        min(row_id) AS from_row_id, arg_min(received_at, row_id) AS valid_from
    FROM (
        SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY subject ORDER BY row_id) AS version_no
        FROM states
    )
    GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY subject ORDER BY version_no) AS valid_to,
    version_no = max(version_no) OVER (PARTITION BY subject) AS is_current
FROM versions
