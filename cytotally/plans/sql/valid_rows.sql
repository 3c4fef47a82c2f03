-- The uploaded rows that break no rule, with typed values.
SELECT row_id, upload_id, exported_at, received_at, project, subject, condition, sex, treatment,
    response, "sample", sample_type, trunc(COLUMNS('(.*)_number'))::BIGINT AS '\1'
FROM (SELECT *, ${parsed_numbers} FROM (${sheet_text}))
WHERE COLUMNS(* EXCLUDE (response, exported_at)) IS NOT NULL
    AND sex IN ('M', 'F')
    AND coalesce(response, 'yes') IN ('yes', 'no')
    AND age_number > -1
    AND least(b_cell_number, cd8_t_cell_number, cd4_t_cell_number, nk_cell_number,
        monocyte_number) >= 0
