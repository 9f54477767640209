WITH @extracts
SELECT * FROM extracts
