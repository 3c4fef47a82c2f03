-- Every saved cohort with every declared population.
SELECT cohort_name, unnest((SELECT list(population) FROM (${declared_populations}))) AS population
FROM cohort_specs
