WITH @extracts
SELECT * FROM extracts WHERE currency = 'USD'
