SELECT sample_id, count(*) AS n_counts, sum(count)::BIGINT AS total_count
FROM cell_counts
GROUP BY sample_id
