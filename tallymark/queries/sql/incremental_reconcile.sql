-- The month travels inside the currency, which keeps each month's cascade apart.
WITH @items,
months AS (SELECT DISTINCT CAST(date_trunc('month', loaded_at) AS date) AS batch FROM items),
known AS (
    SELECT * REPLACE (currency || ' ' || batch AS currency) FROM items JOIN months ON date_trunc('month', loaded_at) <= batch
),
@cascade(known),
history AS (
    SELECT side, row_id, batch, matching_rule AS label,
        matching_rule <> lag(matching_rule) OVER (PARTITION BY side, row_id ORDER BY batch) AS is_change
    FROM known_labelled
)
SELECT side, row_id, arg_min(label, batch) AS first_rule, arg_max(label, batch) AS matching_rule,
    CAST(count(*) FILTER (is_change) AS int) AS change_count, max(batch) FILTER (is_change) AS changed_in
FROM history
GROUP BY side, row_id
