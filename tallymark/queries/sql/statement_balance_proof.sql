WITH delivered AS (
    SELECT nostro_account, bank_transaction_ref, feed_file_name, count(*) AS line_count,
        first(coalesce(opening_balance, page_start_balance) ORDER BY swift_id) AS start_text,
        first(coalesce(closing_balance, page_end_balance) ORDER BY swift_id) AS end_text,
        coalesce(sum(@number(amount)), 0) AS movement, count(@number(amount)) AS amount_count
    FROM swift_feed
    WHERE nostro_account IS NOT NULL AND bank_transaction_ref IS NOT NULL
    GROUP BY ALL
)
SELECT nostro_account, bank_transaction_ref, feed_file_name, line_count, @number(start_text) AS start_balance,
    @number(end_text) AS end_balance, movement, end_balance - start_balance - movement AS difference,
    CASE WHEN difference IS NULL OR amount_count < line_count THEN 'unknown' WHEN difference = 0 THEN 'balanced'
        ELSE 'unbalanced' END AS outcome
FROM delivered
