@feed_rows,
mapping_keys AS (
    SELECT 'NOSTRO_GL' AS side, entity_id AS account_key, * FROM account_mapping
    UNION ALL
    SELECT 'NOSTRO_SWIFT', account_number, * FROM account_mapping
),
first_mappings AS (
    SELECT * FROM mapping_keys QUALIFY row_number() OVER (PARTITION BY side, account_key ORDER BY mapping_id) = 1
),
items AS (
    SELECT f.*, if(f.side = 'NOSTRO_GL', m.account_number, f.account_key) AS account, m.account_currency AS currency,
        m.mapping_id, m.account_name, m.account_currency, m.account_number, m.swift_code, m.country,
        CASE WHEN f.amount < 0 THEN 'Dr' WHEN f.amount > 0 THEN 'Cr' END AS dr_cr
    FROM feed_rows f LEFT JOIN first_mappings m ON f.side = m.side AND f.account_key = m.account_key
)
