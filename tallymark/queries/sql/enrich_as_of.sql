WITH @items
SELECT row_id AS gl_id,
    CASE change_type WHEN 'U' THEN 'changed' WHEN 'D' THEN 'deleted' ELSE if(mapping_id IS NULL, 'unmapped', 'initial') END
        AS origin,
    change_id,
    CASE origin WHEN 'changed' THEN c.account_name WHEN 'initial' THEN i.account_name END AS account_name,
    CASE origin WHEN 'changed' THEN c.account_currency WHEN 'initial' THEN i.account_currency END AS account_currency,
    CASE origin WHEN 'changed' THEN c.account_number WHEN 'initial' THEN i.account_number END AS account_number
FROM items i LEFT JOIN mapping_changes c
    ON c.entity_id = i.account_key AND change_type IN ('U', 'D') AND changed_at <= loaded_at
WHERE side = 'NOSTRO_GL'
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) = 1
