WITH @items,
supports AS (
    SELECT DISTINCT p.row_id, p.account_key AS entity_id, p.account AS mapped_account, l.account_key AS nostro_account
    FROM items p JOIN items l
        ON p.amount = l.amount AND (@real(p.ref_1) = l.ref_1 OR @real(p.ref_2) = l.ref_2 OR @real(p.ref_3) = l.ref_3)
    WHERE p.side = 'NOSTRO_GL' AND l.side = 'NOSTRO_SWIFT' AND p.amount <> 0
        AND p.account_key IS NOT NULL AND l.account_key IS NOT NULL
)
SELECT entity_id, nostro_account, count(*) AS support_count,
    (SELECT count(DISTINCT row_id) FROM supports o WHERE o.entity_id = s.entity_id) AS evidence_count, mapped_account,
    CASE WHEN mapped_account IS NULL THEN 'missing' WHEN mapped_account = nostro_account THEN 'confirmed'
        ELSE 'differs' END AS finding
FROM supports s
GROUP BY entity_id, nostro_account, mapped_account
QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY support_count DESC, nostro_account) = 1
