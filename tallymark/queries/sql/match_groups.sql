WITH @labelled
SELECT matching_rule, match_ref, dc_amount, currency,
    count(*) FILTER (side = 'NOSTRO_GL') AS gl_count, count(*) FILTER (side = 'NOSTRO_SWIFT') AS swift_count,
    sum(amount) FILTER (side = 'NOSTRO_GL') AS gl_total, sum(amount) FILTER (side = 'NOSTRO_SWIFT') AS swift_total,
    count(DISTINCT account) AS account_count, gl_total = swift_total AS balanced
FROM labelled
WHERE NOT is_open
GROUP BY matching_rule, match_ref, dc_amount, currency
