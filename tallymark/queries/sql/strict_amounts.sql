SELECT gl_id, cash_amt AS amount_text, @number(cash_amt) AS amount,
    amount IS NULL AND cash_amt IS NOT NULL AS is_quarantined
FROM gl_feed
