-- Columns <field>_number: each numeric field's value before truncation, null if it is no number.
TRY_CAST(regexp_extract(
    COLUMNS('^(age|time_from_treatment_start|b_cell|cd8_t_cell|cd4_t_cell|nk_cell|monocyte)$'),
    '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1) AS DECIMAL(38, 20)
) AS '\1_number'
