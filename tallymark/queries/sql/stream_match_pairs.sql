WITH @confirmed
SELECT * FROM confirmed
