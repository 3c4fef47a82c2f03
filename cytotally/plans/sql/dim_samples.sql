SELECT "sample" AS sample_id, subject AS subject_id, treatment, sample_type,
    time_from_treatment_start
FROM (${first_valid_rows})
