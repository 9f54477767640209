deciding AS (
    SELECT * FROM mapping_changes
    WHERE entity_id IS NOT NULL AND change_type IN ('U', 'D')
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY changed_at DESC, change_id DESC) = 1
),
current_mapping AS (
    SELECT entity_id, account_name, account_currency, account_number, swift_code, country, change_id AS last_change_id
    FROM deciding
    WHERE change_type = 'U'
    UNION ALL
    SELECT entity_id, account_name, account_currency, account_number, swift_code, country, NULL
    FROM account_mapping
    WHERE entity_id IS NOT NULL AND entity_id NOT IN (SELECT entity_id FROM deciding)
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY mapping_id) = 1
)
