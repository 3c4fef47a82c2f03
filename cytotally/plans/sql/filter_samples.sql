SELECT *
FROM (SELECT DISTINCT pick_id, unnest(sample_ids) AS "sample" FROM sample_picks)
JOIN (${relative_frequencies}) USING ("sample")
