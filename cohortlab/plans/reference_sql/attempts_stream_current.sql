SELECT * FROM current_attempts
