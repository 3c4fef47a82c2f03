SELECT DISTINCT cohort_name, "sample", subject, project, response FROM (${saved_cohort_view})
