SELECT item_id, mapping_id, nostro_account, e.account_name, e.account_currency, m.account_name AS account_name_right,
    m.account_currency AS account_currency_right, swift_code, country,
    mapping_id IS NOT NULL AND (
        e.account_name IS DISTINCT FROM m.account_name OR e.account_currency IS DISTINCT FROM m.account_currency
    ) AS stale
FROM swift_extract e LEFT JOIN account_mapping m ON m.account_number = e.nostro_account
