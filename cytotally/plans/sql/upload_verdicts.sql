-- The first rule that each upload in `uploaded` breaks; missing values must be null already.
WITH parsed AS (
    SELECT *, ${parsed_numbers},
        row_id = min(row_id) OVER (PARTITION BY upload_id, subject) AS opens_subject
    FROM uploaded
), counts AS (
    SELECT upload_id, unnest(range(5)) AS place,
        unnest(['b_cell', 'cd8_t_cell', 'cd4_t_cell', 'nk_cell', 'monocyte']) AS population,
        unnest([b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte]) AS text,
        unnest([b_cell_number, cd8_t_cell_number, cd4_t_cell_number, nk_cell_number,
            monocyte_number]) AS number
    FROM parsed
), attributes AS (
    SELECT upload_id, subject, unnest(range(5)) AS place,
        unnest(['project', 'condition', 'age', 'sex', 'response']) AS field,
        unnest([project, condition, coalesce(age_number::VARCHAR, age), sex, response]) AS value
    FROM parsed
), failures(upload_id, turn, rule, field) AS (
    SELECT upload_id, 1, 'missing_key', 'sample' FROM parsed WHERE "sample" IS NULL
    UNION ALL SELECT upload_id, 2, 'missing_key', 'subject' FROM parsed WHERE subject IS NULL
    UNION ALL SELECT upload_id, 3, 'duplicate_sample', 'sample' FROM parsed
        GROUP BY upload_id, "sample" HAVING count(*) > 1
    UNION ALL SELECT upload_id, 4, 'bad_code', 'sex' FROM parsed WHERE sex NOT IN ('M', 'F')
    UNION ALL SELECT upload_id, 5, 'bad_code', 'response' FROM parsed
        WHERE response NOT IN ('yes', 'no')
    UNION ALL SELECT upload_id, 10 + 3 * place, 'not_number', population FROM counts
        WHERE text IS NOT NULL AND number IS NULL
    UNION ALL SELECT upload_id, 11 + 3 * place, 'missing_count', population FROM counts
        WHERE text IS NULL
    UNION ALL SELECT upload_id, 12 + 3 * place, 'negative_count', population FROM counts
        WHERE number < 0
    UNION ALL SELECT upload_id, 30 + place, 'subject_conflict', field FROM attributes
        GROUP BY upload_id, subject, place, field HAVING count(DISTINCT value) > 1
    UNION ALL SELECT upload_id, 40, 'constraint', NULL FROM parsed
        WHERE opens_subject AND (condition IS NULL OR sex IS NULL OR coalesce(age_number, -1) <= -1)
            OR project IS NULL OR treatment IS NULL OR sample_type IS NULL
            OR time_from_treatment_start_number IS NULL
)
SELECT upload_id, n_rows, rule IS NULL AS accepted, rule AS failed_rule, field AS failed_field
FROM (SELECT upload_id, count(*) AS n_rows FROM uploaded GROUP BY upload_id)
LEFT JOIN (SELECT DISTINCT ON (upload_id) * FROM failures ORDER BY turn) USING (upload_id)
