WITH @summary(consolidated_ledger)
SELECT gl_number, side, COLUMNS('reversal_') FROM summarized
