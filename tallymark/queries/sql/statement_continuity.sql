WITH @paged_lines,
first_lines AS (
    SELECT *, coalesce(opening_balance, page_start_balance) AS start_text,
        coalesce(closing_balance, page_end_balance) AS end_text
    FROM paged_lines
    QUALIFY row_number() OVER (PARTITION BY nostro_account, statement_no, page_no ORDER BY swift_id) = 1
)
SELECT nostro_account, statement_no, page_no,
    [statement_no, page_no]
        = lag(CASE WHEN closing_balance IS NULL THEN [statement_no, page_no + 1] ELSE [statement_no + 1, 1] END) OVER book
        AS in_sequence,
    CAST(@number(start_text) - lag(@number(end_text)) OVER book AS decimal(38, 4)) AS balance_gap
FROM first_lines
WINDOW book AS (PARTITION BY nostro_account ORDER BY statement_no, page_no)
