WITH @items
SELECT side, account_key, count(*) AS row_count, coalesce(sum(dc_amount), 0) AS dc_amount, min(loaded_at) AS first_seen,
    max(loaded_at) AS last_seen, (
        SELECT first(m.account_key ORDER BY m.mapping_id)
        FROM mapping_keys m
        WHERE m.side = i.side AND ltrim(trim(m.account_key, ' '), '0') = nullif(ltrim(trim(i.account_key, ' '), '0'), '')
    ) AS suggested_key
FROM items i
WHERE account_key IS NOT NULL AND mapping_id IS NULL
GROUP BY side, account_key
