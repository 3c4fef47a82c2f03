SELECT count(*) AS n_samples, round_even(sum(count) / count(*) * 100, 0) / 100 AS mean_count
FROM (${analysis_view})
WHERE condition = 'melanoma' AND sex = 'M' AND response = 'yes' AND time_from_treatment_start = 0
    AND population = 'b_cell'
