WITH @ageing(consolidated_ledger)
SELECT * FROM aged
