-- Samples per project, and subjects by response and by sex, of the samples in `roster`.
SELECT 'samples_per_project' AS section, project AS label, count(*) AS n
FROM roster GROUP BY project
UNION ALL
SELECT 'subjects_by_response', response, count(DISTINCT subject)
FROM roster WHERE response IS NOT NULL GROUP BY response
UNION ALL
SELECT 'subjects_by_sex', sex, count(DISTINCT subject) FROM roster GROUP BY sex
