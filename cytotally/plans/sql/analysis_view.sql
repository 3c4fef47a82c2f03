-- The stored frequencies whose sample, subject and project exist, with their attributes.
SELECT f.*, subject_id AS subject, project_name AS project, condition, age, sex, response,
    treatment, sample_type, time_from_treatment_start
FROM (${stored_frequencies}) AS f
JOIN samples ON sample_id = f."sample"
JOIN subjects USING (subject_id)
JOIN projects USING (project_id)
