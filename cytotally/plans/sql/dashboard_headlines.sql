SELECT 'samples_loaded' AS item, format('{:,}', count(*)) AS display FROM samples
UNION ALL SELECT 'frequency_rows', format('{:,}', count(*)) FROM (${relative_frequencies})
UNION ALL SELECT 'baseline_samples', count(*)::VARCHAR FROM (${baseline_cohort})
UNION ALL SELECT 'mean_b_cells', format('{:.2f}', mean_count) FROM (${cohort_mean_count})
UNION ALL SELECT 'significance', coalesce(
    'Significant difference (p < 0.05) in: ' || string_agg(population, ', ' ORDER BY sort_position),
    'No population reached significance at p < 0.05.')
FROM (${significant_populations})
