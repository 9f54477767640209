WITH @built_ledger
SELECT * EXCLUDE (booked_currency) FROM built_ledger
