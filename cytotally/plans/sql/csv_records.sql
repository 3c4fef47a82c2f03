-- The non-blank records of each uploaded file as lists of fields; the header is record 0.
WITH lines AS (
    SELECT file_id, unnest(found) AS line, generate_subscripts(found, 1) AS line_no
    FROM (
        SELECT file_id, regexp_extract_all(regexp_replace(content, '^\x{FEFF}', '') || chr(10),
            '((?:"[^"]*"|[^"\n])*?)\r?\n', 1) AS found
        FROM sheet_files
    )
)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS record_no,
    list_transform(regexp_extract_all(line || ',', '((?:"[^"]*")+|[^,]*),', 1),
        lambda cell: if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)) AS cells
FROM lines
WHERE trim(line, ' ') != ''
