WITH @items,
posting_days AS (
    SELECT account, value_date, count(*) AS postings, row_number() OVER (PARTITION BY account ORDER BY value_date) AS place
    FROM items
    WHERE side = 'NOSTRO_GL' AND account IS NOT NULL AND value_date IS NOT NULL
    GROUP BY account, value_date
),
silent AS (
    SELECT *, place - row_number() OVER (PARTITION BY account ORDER BY value_date) AS spell
    FROM posting_days d
    WHERE NOT EXISTS (SELECT 1 FROM items l WHERE l.account = d.account AND l.entry_day = d.value_date)
)
SELECT account, min(value_date) AS first_day, max(value_date) AS last_day, count(*) AS silent_days,
    CAST(sum(postings) AS bigint) AS posting_count
FROM silent
GROUP BY account, spell
