WITH observations AS (
    SELECT struct_pack(population) AS grp, population, response, percentage
    FROM (${assessed_view})
    WHERE time_from_treatment_start = 0 AND percentage IS NOT NULL
), oriented AS (
    SELECT *, u_statistic / n_pairs AS auc, if(auc >= 0.5, -percentage, percentage) AS turn
    FROM observations JOIN (${mann_whitney}) USING (population)
    WHERE n_pairs > 0
), curve AS (
    SELECT *, count(*) FILTER (response = 'yes') OVER predicted AS hits,
        n_non_responders - count(*) FILTER (response = 'no') OVER predicted AS rejections
    FROM oriented
    WINDOW predicted AS (PARTITION BY population ORDER BY turn)
)
SELECT DISTINCT ON (population) population, auc, if(auc >= 0.5, 'high', 'low') AS direction,
    percentage AS cutoff, hits / n_responders AS sensitivity,
    rejections / n_non_responders AS specificity
FROM curve
ORDER BY hits * n_non_responders + rejections * n_responders DESC, percentage
