SELECT "sample", count(*) AS n_populations,
    (SELECT count(*) FROM cell_populations) - count(*) AS n_absent,
    round(sum(share), 2)::DOUBLE AS percentage_sum,
    coalesce(percentage_sum = 100, false) AS closed
FROM (${stored_frequencies})
GROUP BY "sample"
