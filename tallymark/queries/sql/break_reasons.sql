WITH @labelled,
relatives AS (
    SELECT i.side, i.row_id, min(o.row_id) FILTER (o.dc_amount = i.dc_amount AND o.currency = i.currency) AS taken,
        min(o.row_id) FILTER (o.dc_amount = i.dc_amount) AS same_size, min(o.row_id) AS any_relative
    FROM @cited(labelled) i JOIN @cited(labelled) o USING (pairing, ref)
    WHERE i.side <> o.side
    GROUP BY ALL
),
reasons AS (
    SELECT side, row_id, coalesce(taken, same_size, any_relative) AS relative_id, CASE
        WHEN amount IS NULL THEN 'no_amount'
        WHEN currency IS NULL THEN 'no_currency'
        WHEN coalesce(@real(ref_1), @real(ref_2)) IS NULL THEN 'no_reference'
        WHEN taken IS NOT NULL THEN 'counterpart_taken'
        WHEN same_size IS NOT NULL THEN 'currency_differs'
        WHEN any_relative IS NOT NULL THEN 'amount_differs'
        ELSE 'no_counterpart' END AS reason
    FROM labelled LEFT JOIN relatives USING (side, row_id)
    WHERE is_open
)
SELECT side, row_id, reason, if(starts_with(reason, 'no_'), NULL, relative_id) AS relative_id FROM reasons
