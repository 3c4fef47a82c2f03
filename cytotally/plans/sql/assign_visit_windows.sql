WITH taken AS (
    SELECT subject_id, project_id, sample_id, time_from_treatment_start AS t
    FROM samples JOIN subjects USING (subject_id)
), held AS (
    SELECT * FROM taken JOIN visit_schedules USING (project_id)
    WHERE t BETWEEN coalesce(earliest_time, t) AND coalesce(latest_time, t)
), nearest AS (
    SELECT DISTINCT ON (sample_id) sample_id, planned_time
    FROM held ORDER BY abs(t - planned_time), planned_time
)
SELECT subject_id, planned_time, sample_id, t AS time_from_treatment_start,
    t - planned_time AS deviation,
    CASE WHEN t = planned_time THEN 'on_time' WHEN planned_time IS NOT NULL THEN 'in_window'
        WHEN project_id IN (SELECT project_id FROM visit_schedules) THEN 'unscheduled'
        ELSE 'no_schedule' END AS status
FROM taken LEFT JOIN nearest USING (sample_id)
UNION ALL
SELECT subject_id, planned_time, NULL, NULL, NULL, 'missed'
FROM (
    SELECT subject_id, planned_time FROM taken JOIN visit_schedules USING (project_id)
    EXCEPT SELECT subject_id, planned_time FROM held
)
