WITH observations AS (
    SELECT struct_pack(population) AS grp, response, ${exact_mean_share}::DOUBLE AS percentage
    FROM (${assessed_view})
    WHERE share IS NOT NULL
    GROUP BY population, response, subject
)
SELECT population, ${comparison_columns}
FROM (${declared_populations}) LEFT JOIN (${mann_whitney}) USING (population)
