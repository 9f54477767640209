paged_lines AS (
    SELECT *, CAST(split_part(information, '/', 1) AS int) AS statement_no,
        CAST(split_part(information, '/', 2) AS int) AS page_no
    FROM swift_feed
    WHERE nostro_account IS NOT NULL AND regexp_full_match(information, '[0-9]{1,9}/[0-9]{1,9}')
)
