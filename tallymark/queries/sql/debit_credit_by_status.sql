WITH @summary(consolidated_ledger)
SELECT gl_number, side, COLUMNS('^(debit|credit)_(un)?matched_') FROM summarized
