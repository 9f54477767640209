WITH @labelled,
events AS (
    SELECT currency, side, CAST(loaded_at AS date) AS business_day, dc_amount, true AS is_added, false AS is_cleared
    FROM labelled
    UNION ALL
    SELECT currency, i.side, CAST(greatest(i.loaded_at, min(o.loaded_at)) AS date), dc_amount, false, true
    FROM labelled i JOIN labelled o USING (matching_rule, match_ref, dc_amount, currency)
    WHERE i.side <> o.side
    GROUP BY currency, i.side, i.row_id, i.loaded_at, dc_amount
),
days AS (SELECT currency, side, business_day, @measure(added), @measure(cleared) FROM events GROUP BY ALL),
closed AS (
    SELECT *, CAST(sum(added_count - cleared_count) OVER so_far AS bigint) AS closing_count,
        sum(added_amount - cleared_amount) OVER so_far AS closing_amount
    FROM days
    WINDOW so_far AS (PARTITION BY currency, side ORDER BY business_day)
)
SELECT *, lag(closing_count, 1, 0) OVER so_far AS opening_count, lag(closing_amount, 1, 0) OVER so_far AS opening_amount
FROM closed
WINDOW so_far AS (PARTITION BY currency, side ORDER BY business_day)
