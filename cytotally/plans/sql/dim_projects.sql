SELECT row_number() OVER (ORDER BY project) AS project_id, project AS project_name
FROM (SELECT DISTINCT project FROM (${valid_rows}))
