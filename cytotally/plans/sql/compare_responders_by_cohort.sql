WITH observations AS (
    SELECT struct_pack(cohort_name, population) AS grp, response, percentage
    FROM (${saved_cohort_view})
    WHERE response IN ('yes', 'no')
)
SELECT cohort_name, population, ${comparison_columns}
FROM (${cohort_populations}) LEFT JOIN (${mann_whitney}) USING (cohort_name, population)
