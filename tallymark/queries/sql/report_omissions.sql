WITH placed AS (
    SELECT *, CASE
        WHEN gl_number IS NULL THEN 'no_account'
        WHEN coalesce(side, '') NOT IN ('NOSTRO_GL', 'NOSTRO_SWIFT') THEN 'unknown_side' END AS unplaced
    FROM consolidated_ledger
),
reasons AS (
    SELECT item_id, 'summary' AS report_name, coalesce(unplaced, CASE
        WHEN coalesce(matching_status, '') NOT IN ('MATCHED', 'UNMATCHED', 'Reversal') THEN 'unknown_status'
        WHEN matching_status <> 'Reversal' AND coalesce(carry_forward, '') NOT IN ('Y', 'N') THEN 'unknown_carry_forward'
        END) AS reason, gl_number, dc_amount
    FROM placed
    UNION ALL
    SELECT item_id, 'ageing', coalesce(unplaced, CASE
        WHEN currency IS NULL THEN 'no_currency' WHEN @bucket(ageing) IS NULL THEN 'no_bucket' END), gl_number, dc_amount
    FROM placed
    WHERE matching_status = 'UNMATCHED'
)
SELECT * FROM reasons WHERE reason IS NOT NULL
