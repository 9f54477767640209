@labelled,
cancelling AS (
    SELECT *, row_number() OVER (PARTITION BY side, account, ref_1, amount ORDER BY value_date NULLS LAST, row_id) AS k
    FROM labelled
    WHERE is_open AND @real(ref_1) IS NOT NULL
),
reversals AS (
    SELECT side, d.row_id AS debit_id, c.row_id AS credit_id, account, ref_1 AS own_ref, dc_amount,
        CAST(abs(d.value_date - c.value_date) AS int) AS days_apart
    FROM cancelling d JOIN cancelling c USING (side, account, ref_1, dc_amount, k)
    WHERE d.amount < 0 AND c.amount > 0
)
