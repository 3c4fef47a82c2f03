-- The refusal report without its message, whose wording is free.
WITH uploaded AS (
    SELECT * RENAME (file_id AS upload_id, record_no AS row_id) FROM (${csv_scan})
), cells AS (
    SELECT upload_id AS file_id, row_id,
        unnest(['sex', 'response', 'b_cell', 'cd8_t_cell', 'cd4_t_cell', 'nk_cell', 'monocyte'])
            AS failed_field,
        unnest([sex, response, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte]) AS text,
        unnest([sex NOT IN ('M', 'F'), response NOT IN ('yes', 'no'), b_cell_number IS NULL,
            cd8_t_cell_number IS NULL, cd4_t_cell_number IS NULL, nk_cell_number IS NULL,
            monocyte_number IS NULL]) AS is_bad
    FROM (SELECT *, ${parsed_numbers} FROM uploaded)
), seen AS (
    SELECT file_id, failed_field, string_agg(DISTINCT text, ',' ORDER BY text) AS all_texts,
        string_agg(DISTINCT text, ',' ORDER BY text) FILTER (is_bad) AS bad_texts,
        arg_min(text, row_id) FILTER (is_bad) AS first_bad_text
    FROM cells WHERE text IS NOT NULL GROUP BY ALL
), refused AS (
    SELECT file_id, file_name, missing_columns, failed_field,
        CASE WHEN content IS NULL THEN 'not_found' WHEN NOT passed THEN 'missing_columns'
            ELSE failed_rule END AS rule
    FROM sheet_files
    JOIN (${check_required_columns}) USING (file_id)
    LEFT JOIN (${upload_verdicts}) ON upload_id = file_id
)
SELECT file_id, file_name, rule AS failed_rule, failed_field,
    CASE rule WHEN 'missing_columns' THEN missing_columns WHEN 'bad_code' THEN all_texts
        WHEN 'not_number' THEN first_bad_text END AS named_values,
    if(rule = 'bad_code', bad_texts, NULL) AS bad_codes
FROM refused LEFT JOIN seen USING (file_id, failed_field)
WHERE rule IS NOT NULL
