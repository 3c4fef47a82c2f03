WITH uploaded AS (
    SELECT * RENAME (file_id AS upload_id, record_no AS row_id) FROM (${csv_scan})
), statuses AS (
    SELECT file_id, CASE WHEN content IS NULL THEN 'not_found'
        WHEN NOT passed THEN 'missing_columns'
        ELSE coalesce(failed_rule, 'loaded') END AS status
    FROM sheet_files
    JOIN (${check_required_columns}) USING (file_id)
    LEFT JOIN (${upload_verdicts}) ON upload_id = file_id
), numbers AS (
    SELECT *, ${parsed_numbers},
        row_id = min(row_id) OVER (PARTITION BY upload_id, subject) AS opens_subject
    FROM uploaded
)
SELECT file_id, status, count(DISTINCT project) AS n_projects,
    count(DISTINCT subject) AS n_subjects, count(row_id) AS n_samples,
    if(status = 'loaded', 5, 0)::BIGINT AS n_populations, 5 * count(row_id) AS n_counts,
    count(*) FILTER (opens_subject AND response = 'yes') AS n_responders,
    coalesce(sum(trunc(b_cell_number) + trunc(cd8_t_cell_number) + trunc(cd4_t_cell_number)
        + trunc(nk_cell_number) + trunc(monocyte_number)), 0)::BIGINT AS total_cells
FROM statuses
LEFT JOIN numbers ON upload_id = if(status = 'loaded', file_id, NULL)
GROUP BY file_id, status
