WITH @summary(consolidated_ledger)
SELECT gl_number, side, COLUMNS('^(un)?matched_') FROM summarized
