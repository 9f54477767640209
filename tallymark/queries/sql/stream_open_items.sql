WITH @items,
balances AS (
    SELECT account, ref_1 AS own_ref, amount, CAST(sum(if(side = 'NOSTRO_GL', 1, -1)) AS bigint) AS surplus
    FROM items
    WHERE account IS NOT NULL AND amount IS NOT NULL AND @real(ref_1) IS NOT NULL
    GROUP BY ALL
)
SELECT account, own_ref, amount, if(surplus > 0, 'NOSTRO_GL', 'NOSTRO_SWIFT') AS open_side, abs(surplus) AS open_count
FROM balances
WHERE surplus <> 0
