WITH wide AS (${first_valid_rows})
SELECT "sample" AS sample_id, population_id, population_name, count
FROM (${wide_frequencies}) JOIN cell_populations ON population_name = population
