WITH @items
SELECT side, row_id, 'missing_account' AS check_name, NULL AS found_text FROM items WHERE account_key IS NULL
UNION ALL
SELECT side, row_id, if(amount_text IS NULL, 'missing_amount', 'bad_amount'), amount_text FROM items WHERE amount IS NULL
UNION ALL
SELECT side, row_id, if(date_text IS NULL, 'missing_date', 'bad_date'), date_text FROM items WHERE value_date IS NULL
UNION ALL
SELECT side, row_id, 'unmapped_account', account_key FROM items WHERE account_key IS NOT NULL AND mapping_id IS NULL
UNION ALL
SELECT side, row_id, 'no_reference', NULL FROM items WHERE @real(ref_1) IS NULL AND @real(ref_2) IS NULL
UNION ALL
SELECT side, row_id, 'currency_mismatch', entity_currency FROM items WHERE entity_currency <> currency
