-- Each sample's first valid row.
SELECT * FROM (${valid_rows})
QUALIFY row_id = min(row_id) OVER (PARTITION BY "sample")
