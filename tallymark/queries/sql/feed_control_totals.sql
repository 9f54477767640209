WITH @feed_rows
SELECT side, feed_file_name, count(*) AS row_count, @measure(debit), @measure(credit),
    count(*) FILTER (amount IS NULL) AS no_amount_count,
    count(*) FILTER (CAST(loaded_at AS date) - value_date > 3) AS late_count,
    min(value_date) AS first_value_date, max(value_date) AS last_value_date
FROM (SELECT *, amount < 0 AS is_debit, amount >= 0 AS is_credit FROM feed_rows)
GROUP BY side, feed_file_name
