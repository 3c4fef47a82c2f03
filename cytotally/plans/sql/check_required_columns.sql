WITH headers AS (
    SELECT file_id, list_distinct(coalesce(cells, [])) AS names
    FROM sheet_files
    LEFT JOIN (SELECT * FROM (${csv_records}) WHERE record_no = 0) USING (file_id)
), compared AS (
    SELECT *,
        list_filter(${required_columns}, lambda name: NOT list_contains(names, name)) AS absent
    FROM headers
)
SELECT file_id, len(absent) = 0 AS passed, len(absent) AS n_missing,
    coalesce(array_to_string(list_sort(absent), ','), '') AS missing_columns,
    len(names) - (15 - len(absent)) AS n_extra
FROM compared
