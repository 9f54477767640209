@reversals,
built_ledger AS (
    SELECT i.side, row_id, i.account AS gl_number, account_name AS gl_name, currency, value_date, i.dc_amount,
        if(amount < 0, 'Dr', 'Cr') AS drcr_ind,
        if(amount < 0, i.dc_amount, 0) AS total_debit,
        if(amount < 0, 0, i.dc_amount) AS total_credit,
        CASE WHEN NOT is_open THEN 'MATCHED' WHEN r.id IS NOT NULL THEN 'Reversal' ELSE 'UNMATCHED' END AS matching_status,
        if(value_date < DATE '2024-04-01', 'Y', 'N') AS carry_forward,
        CAST(DATE '2024-04-30' - value_date AS int) AS ageing,
        if(i.side = 'NOSTRO_GL', entity_currency, currency) AS booked_currency
    FROM labelled i
    LEFT JOIN (SELECT side, unnest([debit_id, credit_id]) AS id FROM reversals) r ON r.side = i.side AND r.id = row_id
)
