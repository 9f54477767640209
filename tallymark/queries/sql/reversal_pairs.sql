WITH @reversals
SELECT * FROM reversals
