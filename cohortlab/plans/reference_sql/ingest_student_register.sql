SELECT * FROM current_register
