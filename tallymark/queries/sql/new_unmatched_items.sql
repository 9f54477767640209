SELECT item_id, gl_number, side, dc_amount
FROM consolidated_ledger
WHERE matching_status = 'UNMATCHED' AND carry_forward = 'N'
