SELECT item_id, gl_number, currency, dc_amount, ageing
FROM consolidated_ledger
WHERE matching_status = 'UNMATCHED' AND ageing BETWEEN 28 AND 59
