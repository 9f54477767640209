WITH @summary(consolidated_ledger)
SELECT gl_number, side, COLUMNS('^carry_forward_') FROM summarized
