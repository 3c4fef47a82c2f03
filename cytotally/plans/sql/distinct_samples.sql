SELECT *, row_number() OVER (ORDER BY "sample") AS sort_position
FROM (SELECT DISTINCT "sample", total_count FROM (${stored_frequencies}))
