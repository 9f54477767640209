WITH @labelled,
sums AS (
    SELECT account, currency,
        coalesce(sum(amount) FILTER (side = 'NOSTRO_GL'), 0) AS gl_total,
        coalesce(sum(amount) FILTER (side = 'NOSTRO_SWIFT'), 0) AS swift_total,
        coalesce(sum(amount) FILTER (is_open AND side = 'NOSTRO_GL' AND amount < 0), 0) AS open_gl_debits,
        coalesce(sum(amount) FILTER (is_open AND side = 'NOSTRO_GL' AND amount > 0), 0) AS open_gl_credits,
        coalesce(sum(amount) FILTER (is_open AND side = 'NOSTRO_SWIFT' AND amount < 0), 0) AS open_swift_debits,
        coalesce(sum(amount) FILTER (is_open AND side = 'NOSTRO_SWIFT' AND amount > 0), 0) AS open_swift_credits
    FROM labelled
    GROUP BY ALL
)
SELECT *, gl_total - swift_total AS difference,
    difference - open_gl_debits - open_gl_credits + open_swift_debits + open_swift_credits AS unexplained,
    unexplained = 0 AS proved
FROM sums
