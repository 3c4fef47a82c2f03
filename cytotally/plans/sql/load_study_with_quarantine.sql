SELECT "sample" AS sample_id, subject AS subject_id,
    dense_rank() OVER (ORDER BY project) AS project_id, project AS project_name, condition, age,
    sex, response, treatment, sample_type, time_from_treatment_start, 5::BIGINT AS n_counts,
    b_cell + cd8_t_cell + cd4_t_cell + nk_cell + monocyte AS total_count
FROM (${loadable_rows})
