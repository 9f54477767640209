WITH @ageing(consolidated_ledger)
SELECT gl_number, currency, side, total_count, total_value FROM aged
