WITH picks AS (
    SELECT pick_id, coalesce(len(sample_ids), 0) = 0 AS shows_all FROM sample_picks
), sizes AS (
    SELECT pick_id AS filtered_by, count(DISTINCT "sample") AS n_samples, count(*) AS n_rows,
        sum(count)::BIGINT AS total_cells
    FROM ((${filter_samples}) UNION ALL BY NAME (${relative_frequencies}))
    GROUP BY pick_id
)
SELECT pick_id, shows_all, coalesce(n_samples, 0) AS n_samples, coalesce(n_rows, 0) AS n_rows,
    coalesce(total_cells, 0) AS total_cells, format('{:,} rows', coalesce(n_rows, 0)) AS caption
FROM picks LEFT JOIN sizes ON filtered_by IS NOT DISTINCT FROM if(shows_all, NULL, pick_id)
