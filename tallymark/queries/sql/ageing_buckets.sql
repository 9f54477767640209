WITH @ageing(consolidated_ledger)
SELECT * EXCLUDE (total_count, total_value) FROM aged
