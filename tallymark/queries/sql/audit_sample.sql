WITH laid_out AS (
    SELECT *, sum(abs(dc_amount)) OVER (PARTITION BY currency ORDER BY item_id) AS item_end,
        sum(abs(dc_amount)) OVER (PARTITION BY currency) AS population_amount
    FROM consolidated_ledger
    WHERE matching_status = 'MATCHED' AND dc_amount <> 0
)
SELECT item_id, gl_number, currency, dc_amount, CAST(count(*) AS int) AS hit_count, population_amount
FROM (SELECT *, unnest(range(1, 100, 2)) AS point FROM laid_out)
WHERE point * population_amount > 100 * (item_end - abs(dc_amount)) AND point * population_amount <= 100 * item_end
GROUP BY ALL
