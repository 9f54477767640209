WITH runs AS (
    SELECT *, rank() OVER (PARTITION BY gl_number, statement_date ORDER BY executed_at DESC NULLS LAST) AS age
    FROM consolidated_ledger
)
SELECT item_id, gl_number, statement_date, executed_at, side, matching_status, dc_amount,
    count(*) FILTER (age > 1) OVER (PARTITION BY gl_number, statement_date) AS replaced_count
FROM runs
QUALIFY age = 1
