SELECT * FROM current_status
