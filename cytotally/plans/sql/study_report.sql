SELECT 'rows_written' AS section, 'relative_frequencies' AS label, count(*)::DOUBLE AS value
FROM (${relative_frequencies})
UNION ALL SELECT 'rows_written', 'compare_responders', count(*) FROM (${compare_responders})
UNION ALL SELECT 'rows_written', 'box_summary', count(*) FROM (${box_summary})
UNION ALL SELECT 'rows_written', 'baseline_cohort', count(*) FROM (${baseline_cohort})
UNION ALL SELECT 'significant', population, p_value FROM (${significant_populations})
UNION ALL SELECT section, label, n FROM (${baseline_summary})
UNION ALL SELECT 'mean_count', 'b_cell', mean_count FROM (${cohort_mean_count})
