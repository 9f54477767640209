WITH @summary(consolidated_ledger)
SELECT * FROM summarized
