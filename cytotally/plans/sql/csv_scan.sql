WITH records AS (${csv_records}), headers AS (
    SELECT file_id, cells AS names FROM records
    WHERE record_no = 0 AND list_has_all(cells, ${required_columns})
), bound AS (
    SELECT file_id, record_no, list_transform(
        list_transform(${required_columns}, lambda name: cells[list_position(names, name)]),
        lambda cell: if(cell IN (${missing_tokens}), NULL, cell)) AS f
    FROM records JOIN headers USING (file_id)
    WHERE record_no > 0
)
SELECT file_id, record_no, f[1] AS project, f[2] AS subject, f[3] AS condition, f[4] AS age,
    f[5] AS sex, f[6] AS treatment, f[7] AS response, f[8] AS "sample", f[9] AS sample_type,
    f[10] AS time_from_treatment_start, f[11] AS b_cell, f[12] AS cd8_t_cell, f[13] AS cd4_t_cell,
    f[14] AS nk_cell, f[15] AS monocyte
FROM bound
