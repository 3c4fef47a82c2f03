-- The analysis view of melanoma patients' blood cell samples on the study drug.
SELECT * FROM (${analysis_view})
WHERE condition = 'melanoma' AND treatment = 'miraclib' AND sample_type = 'PBMC'
