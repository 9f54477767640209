WITH @items
SELECT date_trunc('hour', loaded_at) AS hour_start, currency, @measure(debit), @measure(credit)
FROM (SELECT *, amount < 0 AS is_debit, coalesce(amount, 0) >= 0 AS is_credit FROM items WHERE side = 'NOSTRO_GL')
GROUP BY ALL
