-- Each stored count of a listed population, with its share as a decimal and as a double.
SELECT sample_id AS "sample", total_count, n_counts, population_name AS population, count,
    ${exact_percentage} AS share, share::DOUBLE AS percentage
FROM cell_counts
JOIN (${sample_totals}) USING (sample_id)
JOIN cell_populations USING (population_id)
