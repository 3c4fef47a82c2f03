WITH cells AS (
    SELECT subject, field, row_id, text,
        if(field = 'age', coalesce(age_number::VARCHAR, text), text) AS value
    FROM (
        UNPIVOT (SELECT *, ${parsed_numbers} FROM (${sheet_text}) WHERE subject IS NOT NULL)
        ON project, condition, age, sex, response INTO NAME field VALUE text
    )
), compared AS (
    SELECT *, first_value(value) OVER (PARTITION BY subject, field ORDER BY row_id) AS known
    FROM cells
)
SELECT subject, field, count(DISTINCT value) AS n_values, count(*) AS n_rows,
    arg_min(text, row_id) AS first_value,
    min(row_id) FILTER (value != known) AS first_conflict_row_id
FROM compared
GROUP BY subject, field
HAVING n_values > 1
