SELECT field, value,
    CASE field WHEN 'sex' THEN value IN ('M', 'F') WHEN 'response' THEN value IN ('yes', 'no')
        ELSE true END AS allowed,
    count(*) AS n_rows, count(DISTINCT upload_id) AS n_uploads, min(row_id) AS first_row_id
FROM (
    UNPIVOT (${sheet_text})
    ON sex, response, condition, treatment, sample_type INTO NAME field VALUE value
)
GROUP BY field, value
