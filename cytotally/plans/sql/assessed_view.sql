-- The trial's frequencies whose subject has a response.
SELECT * FROM (${trial_view}) WHERE response IN ('yes', 'no')
