SELECT "sample", count(*) AS n_rows, count(DISTINCT upload_id) AS n_uploads,
    count(DISTINCT subject) AS n_subjects,
    count(DISTINCT [project, subject, condition, age, sex, treatment, response, sample_type,
        time_from_treatment_start, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte]
    ) AS n_versions,
    min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM (${sheet_text})
WHERE "sample" IS NOT NULL
GROUP BY "sample"
HAVING count(*) > 1
