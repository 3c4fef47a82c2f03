WITH uploaded AS (${sheet_text})
SELECT * FROM (${upload_verdicts})
