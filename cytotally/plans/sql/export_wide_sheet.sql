SELECT * FROM (
    PIVOT (${analysis_view})
    ON population IN ('b_cell', 'cd8_t_cell', 'cd4_t_cell', 'nk_cell', 'monocyte') USING max(count)
    GROUP BY project, subject, condition, age, sex, treatment, response, "sample", sample_type,
        time_from_treatment_start
)
WHERE COLUMNS(* EXCLUDE (response)) IS NOT NULL
