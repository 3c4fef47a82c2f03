WITH members AS (
    SELECT DISTINCT subject, project, sex, age,
        unnest([coalesce(response, 'unknown'), 'all']) AS arm
    FROM (${trial_view})
    WHERE time_from_treatment_start = 0
)
SELECT arm, count(subject) AS n_subjects, count(*) FILTER (sex = 'M') AS n_male,
    count(*) FILTER (sex = 'F') AS n_female, count(DISTINCT project) AS n_projects,
    avg(age) AS mean_age, stddev_samp(age) AS sd_age, quantile_cont(age, 0.5) AS median_age,
    min(age) AS min_age, max(age) AS max_age
FROM (SELECT unnest(['yes', 'no', 'unknown', 'all']) AS arm)
LEFT JOIN members USING (arm)
GROUP BY arm
