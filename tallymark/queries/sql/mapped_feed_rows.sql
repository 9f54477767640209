WITH @items
SELECT side, row_id, mapping_id, account_name, account_currency,
    if(side = 'NOSTRO_GL', account_number, NULL) AS account_number, swift_code, country
FROM feed_rows LEFT JOIN mapping_keys USING (side, account_key)
