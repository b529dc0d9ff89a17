SELECT * EXCLUDE (run_id, produced_at) FROM (${conformed_records})
