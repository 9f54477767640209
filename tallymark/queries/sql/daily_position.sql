WITH @items,
days AS (
    SELECT account, currency, value_date, coalesce(sum(amount) FILTER (side = 'NOSTRO_GL'), 0) AS gl_movement,
        coalesce(sum(amount) FILTER (side = 'NOSTRO_SWIFT'), 0) AS swift_movement
    FROM items
    WHERE account IS NOT NULL AND value_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(gl_movement) OVER so_far AS gl_position, sum(swift_movement) OVER so_far AS swift_position,
    sum(gl_movement - swift_movement) OVER so_far AS gap
FROM days
WINDOW so_far AS (PARTITION BY account, currency ORDER BY value_date)
