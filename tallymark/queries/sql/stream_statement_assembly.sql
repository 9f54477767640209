WITH @paged_lines,
arrived AS (
    SELECT nostro_account, statement_no, page_no, min(loaded_at) AS arrived_at,
        min(if(count(closing_balance) > 0, page_no, NULL)) OVER (PARTITION BY nostro_account, statement_no) AS last_page
    FROM paged_lines
    WHERE page_no >= 1
    GROUP BY nostro_account, statement_no, page_no
)
SELECT nostro_account, statement_no, count(*) AS pages_seen, last_page,
    coalesce(count(*) FILTER (page_no <= last_page) = last_page, false) AS is_complete,
    if(is_complete, max(arrived_at) FILTER (page_no <= last_page), NULL) AS completed_at
FROM arrived
GROUP BY nostro_account, statement_no, last_page
