feed_rows AS (
    SELECT *, @number(amount_text) AS amount, abs(@number(amount_text)) AS dc_amount, @day(date_text) AS value_date
    FROM (
        SELECT 'NOSTRO_GL' AS side, gl_id AS row_id, entity_id AS account_key, cash_amt AS amount_text,
            settle_date AS date_text, trans_num AS ref_1, external_tx_num AS ref_2, external_tx_num AS ref_3,
            trade_remarks AS narrative, entity_currency, NULL AS entry_day, feed_file_name, loaded_at
        FROM gl_feed
        UNION ALL
        SELECT 'NOSTRO_SWIFT', swift_id, nostro_account, amount, value_date, transaction_ref, institution_ref,
            transaction_ref, description, NULL, @day(entry_date), feed_file_name, loaded_at
        FROM swift_feed
    )
)
