-- The two-sided Mann-Whitney test per `grp` of `observations(grp, response, percentage)`.
WITH RECURSIVE ranked AS (
    SELECT *, count(*) OVER (PARTITION BY grp, percentage) AS tied,
        rank() OVER (PARTITION BY grp ORDER BY percentage) + (tied - 1) / 2 AS mid_rank
    FROM observations
), sums AS (
    SELECT grp, count(*) AS n,
        count(*) FILTER (response = 'yes') AS n_responders,
        count(*) FILTER (response = 'no') AS n_non_responders,
        list(percentage ORDER BY percentage)
            FILTER (response = 'yes' AND percentage IS NOT NULL) AS xs,
        list(percentage ORDER BY percentage)
            FILTER (response = 'no' AND percentage IS NOT NULL) AS ys,
        n_responders * n_non_responders AS n_pairs,
        least(n_responders, n_non_responders) AS smaller,
        sum(mid_rank) FILTER (response = 'yes') - n_responders * (n_responders + 1) / 2 AS u,
        n_pairs / 12 * (n + 1 - sum(tied * tied - 1) / nullif(n * (n - 1), 0)) AS u_variance,
        CASE WHEN n_pairs = 0 OR count(percentage) < n THEN 'none'
            WHEN max(tied) = 1 AND smaller <= 8 THEN 'exact'
            WHEN max(tied) = n THEN 'all_tied'
            ELSE 'normal' END AS method
    FROM ranked
    GROUP BY grp
), orderings AS (
    -- ways[k + 1] counts the orderings with U = k, for i values in the smaller arm.
    SELECT grp, smaller, n - smaller AS larger, 0 AS i, 1::HUGEINT AS n_orderings,
        list_transform(range(least(u, n_pairs - u)::BIGINT + 1), lambda k: (k = 0)::HUGEINT) AS ways
    FROM sums
    WHERE method = 'exact'
    UNION ALL
    SELECT grp, smaller, larger, i + 1, n_orderings * (larger + i + 1) // (i + 1),
        list_transform(range(len(ways)), lambda k: list_sum(list_transform(
            range(k % (i + 1), k + 1, i + 1),
            lambda j: ways[j + 1] - if(j > larger + i, ways[j - larger - i], 0))))
    FROM orderings
    WHERE i < smaller
), tests AS (
    SELECT sums.*, least(1, 2 * list_sum(ways) / n_orderings) AS exact_p, 1 AS freedom,
        greatest(abs(u - n_pairs / 2) - 0.5, 0) ** 2 / nullif(u_variance, 0) AS chi_square
    FROM sums
    LEFT JOIN (SELECT * FROM orderings WHERE i = smaller) USING (grp)
)
SELECT unnest(grp), n, n_responders, n_non_responders, n_pairs, u_variance, method,
    (xs[(len(xs) + 1) // 2] + xs[len(xs) // 2 + 1]) / 2 AS median_responder,
    (ys[(len(ys) + 1) // 2] + ys[len(ys) // 2 + 1]) / 2 AS median_non_responder,
    if(method = 'none', NULL, u) AS u_statistic,
    CASE method WHEN 'exact' THEN exact_p WHEN 'all_tied' THEN 1
        WHEN 'normal' THEN ${chi_square_tail} END AS p
FROM tests
