SELECT gl_number, currency, side, @measure(matched), @measure(unmatched), @measure(reversal),
    count(*) - matched_count - unmatched_count - reversal_count AS other_count, max(executed_at) AS last_executed_at
FROM @classified
WHERE gl_number IS NOT NULL AND side IN ('NOSTRO_GL', 'NOSTRO_SWIFT')
GROUP BY gl_number, currency, side
