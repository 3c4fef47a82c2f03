WITH cohort AS (
    SELECT *, (share * 10000)::BIGINT AS scaled
    FROM (${assessed_view}) JOIN (${declared_populations}) USING (population)
), boxes AS (
    SELECT population, response, ${box_fences} FROM cohort GROUP BY population, response
)
SELECT population, response, "sample", percentage, if(scaled < low, 'low', 'high') AS side
FROM cohort JOIN boxes USING (population, response)
WHERE scaled NOT BETWEEN low AND high
