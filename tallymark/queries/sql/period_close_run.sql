WITH @built_ledger, @summary(built_ledger), @ageing(built_ledger),
listed AS (SELECT * FROM built_ledger WHERE matching_status = 'UNMATCHED' AND gl_number IS NOT NULL)
SELECT 'consolidated' AS output_name, count(*) AS row_count, coalesce(sum(dc_amount), 0) AS amount_total FROM built_ledger
UNION ALL
SELECT 'summary', count(*), coalesce(sum(
    matched_amount + unmatched_amount + reversal_amount + carry_forward_matched_amount + carry_forward_unmatched_amount
), 0) FROM summarized
UNION ALL
SELECT 'ageing', count(*), coalesce(sum(total_value), 0) FROM aged
UNION ALL
SELECT 'open_all', count(*), coalesce(sum(dc_amount), 0) FROM listed
UNION ALL
SELECT 'open_usd', count(*), coalesce(sum(dc_amount), 0) FROM listed WHERE booked_currency = 'USD'
