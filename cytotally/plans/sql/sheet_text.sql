-- The uploaded rows with every missing value as null.
SELECT row_id, upload_id, exported_at, received_at,
    CASE WHEN COLUMNS(* EXCLUDE (row_id, upload_id, exported_at, received_at))
        NOT IN (${missing_tokens})
    THEN COLUMNS(* EXCLUDE (row_id, upload_id, exported_at, received_at)) END
FROM sheet_rows
