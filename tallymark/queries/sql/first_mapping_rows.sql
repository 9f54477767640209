SELECT entity_id, mapping_id, account_name, account_currency, account_number, swift_code, country
FROM account_mapping
WHERE entity_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY mapping_id) = 1
