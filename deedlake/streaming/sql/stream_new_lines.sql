SELECT DISTINCT * EXCLUDE (line_id, created_at) FROM mutations
