SELECT DISTINCT gl_number, currency FROM consolidated_ledger
