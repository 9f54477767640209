WITH @labelled,
rates AS (
    SELECT CAST(date_trunc('month', value_date) AS date) AS value_month, currency, side, matching_rule,
        count(*) AS item_count, coalesce(sum(dc_amount), 0) AS dc_amount
    FROM labelled
    GROUP BY ALL
)
SELECT *, item_count / sum(item_count) OVER (PARTITION BY value_month, currency, side) AS item_share FROM rates
