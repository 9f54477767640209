WITH @current_mapping
SELECT * FROM current_mapping
