WITH RECURSIVE claims AS (
    SELECT * FROM (
        SELECT DISTINCT "sample", subject FROM (${sheet_text})
        WHERE "sample" IS NOT NULL AND subject IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY "sample") > 1
), reached(subject, label) AS (
    SELECT subject, subject FROM claims
    UNION
    SELECT there.subject, label
    FROM (
        SELECT "sample", min(label) AS label
        FROM reached JOIN claims USING (subject)
        GROUP BY "sample"
    )
    JOIN claims AS there USING ("sample")
    WHERE label < there.subject
), members AS (
    SELECT subject, min(label) AS group_id FROM reached GROUP BY subject
)
SELECT * FROM members JOIN (
    SELECT group_id, count(DISTINCT subject) AS group_size,
        count(DISTINCT "sample") AS n_shared_samples
    FROM members JOIN claims USING (subject)
    GROUP BY group_id
) USING (group_id)
