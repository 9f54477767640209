WITH @labelled
SELECT currency, side, matching_rule, count(*) AS item_count, coalesce(sum(dc_amount), 0) AS dc_amount
FROM labelled
GROUP BY ALL
