WITH @items,
repeated AS (
    SELECT side, account_key, count(*) AS mapping_rows, min(mapping_id) AS first_mapping_id,
        count(DISTINCT [account_name, account_currency, account_number, swift_code, country]) AS variants
    FROM mapping_keys
    WHERE account_key IS NOT NULL
    GROUP BY side, account_key
    HAVING count(*) > 1
)
SELECT if(side = 'NOSTRO_GL', 'entity_id', 'account_number') AS key_name, account_key AS key_value, mapping_rows,
    first_mapping_id, variants, count(row_id) AS feed_rows, count(row_id) * (mapping_rows - 1) AS extra_rows
FROM repeated LEFT JOIN feed_rows USING (side, account_key)
GROUP BY side, account_key, mapping_rows, first_mapping_id, variants
