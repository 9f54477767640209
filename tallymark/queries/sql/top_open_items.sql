SELECT item_id, gl_number, currency,
    CAST(row_number() OVER (owner ORDER BY abs(dc_amount) DESC, ageing DESC, item_id) AS int) AS place_no,
    side, dc_amount, ageing, count(*) OVER owner AS group_count, sum(abs(dc_amount)) OVER owner AS group_amount
FROM consolidated_ledger
WHERE matching_status = 'UNMATCHED' AND ageing >= 28 AND isfinite(ageing) AND gl_number IS NOT NULL AND dc_amount IS NOT NULL
WINDOW owner AS (PARTITION BY gl_number, currency)
QUALIFY place_no <= 10
