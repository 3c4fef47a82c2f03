WITH wide AS (${loadable_rows}), earlier AS (${analysis_view}), final AS (
    SELECT project, 'kept' AS action, "sample", count
    FROM earlier WHERE project NOT IN (SELECT project FROM wide)
    UNION ALL
    SELECT project, if(project IN (SELECT project FROM earlier), 'replaced', 'added'),
        "sample", count
    FROM (${wide_frequencies})
)
SELECT project, action, count(DISTINCT "sample") AS n_samples, count(*) AS n_counts,
    sum(count)::BIGINT AS total_cells
FROM final
GROUP BY ALL
