WITH cells AS (
    SELECT row_id, upload_id, field, raw_value,
        field IN (SELECT population FROM (${declared_populations})) AS is_count,
        TRY_CAST(regexp_extract(raw_value,
            '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1) AS DECIMAL(38, 20)
        ) AS number
    FROM sheet_rows UNPIVOT INCLUDE NULLS (
        raw_value FOR field IN (COLUMNS(* EXCLUDE (row_id, upload_id, exported_at, received_at))))
), judged AS (
    SELECT row_id, upload_id, field,
        CASE WHEN raw_value IS NULL OR raw_value IN (${missing_tokens})
                THEN if(field = 'response', NULL, 'missing')
            WHEN field = 'sex' AND raw_value NOT IN ('M', 'F') THEN 'bad_code'
            WHEN field = 'response' AND raw_value NOT IN ('yes', 'no') THEN 'bad_code'
            WHEN (is_count OR field IN ('age', 'time_from_treatment_start')) AND number IS NULL
                THEN 'not_number'
            WHEN is_count AND number < 0 OR field = 'age' AND number <= -1 THEN 'negative'
        END AS rule,
        raw_value
    FROM cells
)
SELECT * FROM judged WHERE rule IS NOT NULL
