WITH panel AS (
    SELECT sample_id, population_name AS name, count,
        sum(count) OVER (PARTITION BY sample_id)::BIGINT AS total_count
    FROM cell_counts JOIN cell_populations USING (population_id)
    WHERE population_name IN ('b_cell', 'cd8_t_cell', 'cd4_t_cell', 'nk_cell')
)
SELECT sample_id AS "sample", total_count AS panel_total,
    max(share) FILTER (name = 'b_cell') AS b_cell_share,
    max(share) FILTER (name = 'cd8_t_cell') AS cd8_t_cell_share,
    max(share) FILTER (name = 'cd4_t_cell') AS cd4_t_cell_share,
    max(share) FILTER (name = 'nk_cell') AS nk_cell_share,
    max(count) FILTER (name = 'cd4_t_cell') / nullif(max(count) FILTER (name = 'cd8_t_cell'), 0)
        AS cd4_cd8_ratio
FROM (SELECT *, ${exact_percentage}::DOUBLE AS share FROM panel)
GROUP BY sample_id, total_count
HAVING count(*) = 4
