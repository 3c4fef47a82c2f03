WITH counts AS (
    SELECT sample_id, map(list(population_name), list(count)) AS cells
    FROM cell_counts JOIN cell_populations USING (population_id)
    GROUP BY sample_id
), both_sides AS (
    SELECT 'old' AS side, sample_id AS "sample", subject_id AS subject, project_name AS project,
        condition, age, sex, response, treatment, sample_type, time_from_treatment_start,
        cells['b_cell'] AS b_cell, cells['cd8_t_cell'] AS cd8_t_cell,
        cells['cd4_t_cell'] AS cd4_t_cell, cells['nk_cell'] AS nk_cell,
        cells['monocyte'] AS monocyte
    FROM samples
    LEFT JOIN subjects USING (subject_id)
    LEFT JOIN projects USING (project_id)
    LEFT JOIN counts USING (sample_id)
    UNION ALL BY NAME
    SELECT 'new' AS side, * FROM (${loadable_rows})
), fields AS (
    SELECT side, "sample",
        list_sum([b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte])::BIGINT AS total,
        unnest(${required_columns}) AS field,
        unnest([project, subject, condition, age::VARCHAR, sex, treatment, response, "sample",
            sample_type] || [time_from_treatment_start, b_cell, cd8_t_cell, cd4_t_cell, nk_cell,
            monocyte]::VARCHAR[]) AS value
    FROM both_sides
)
SELECT "sample",
    CASE WHEN o.side IS NULL THEN 'added' WHEN n.side IS NULL THEN 'removed' ELSE 'changed' END
        AS change,
    string_agg(field, ',' ORDER BY field) FILTER (o.side != n.side) AS changed_fields,
    o.total AS old_total, n.total AS new_total
FROM (SELECT * FROM fields WHERE side = 'old') AS o
FULL JOIN (SELECT * FROM fields WHERE side = 'new') AS n USING ("sample", field)
WHERE o.value IS DISTINCT FROM n.value
GROUP BY ALL
