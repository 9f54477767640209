WITH @labelled, @current_mapping,
new_keys AS (
    SELECT 'NOSTRO_GL' AS side, entity_id AS account_key, * FROM current_mapping
    UNION ALL
    SELECT 'NOSTRO_SWIFT', account_number, * FROM current_mapping
    QUALIFY row_number() OVER (PARTITION BY account_number ORDER BY entity_id) = 1
),
remapped AS (
    SELECT f.*, if(f.side = 'NOSTRO_GL', account_number, f.account_key) AS account, account_currency AS currency
    FROM feed_rows f LEFT JOIN new_keys m ON f.side = m.side AND f.account_key = m.account_key
),
@cascade(remapped)
SELECT side, row_id, o.account AS old_account, n.account AS new_account, o.currency AS old_currency,
    n.currency AS new_currency, o.matching_rule AS old_rule, n.matching_rule AS new_rule
FROM labelled o JOIN remapped_labelled n USING (side, row_id)
WHERE o.account IS DISTINCT FROM n.account OR o.currency IS DISTINCT FROM n.currency OR o.matching_rule <> n.matching_rule
