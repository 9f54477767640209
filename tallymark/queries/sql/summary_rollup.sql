WITH countries AS (
    SELECT account_number, first(country ORDER BY mapping_id) AS country FROM account_mapping GROUP BY account_number
)
SELECT CASE grouping(country, gl_number) WHEN 0 THEN 'account' WHEN 1 THEN 'country' ELSE 'currency' END AS level_name,
    currency, country, gl_number, count(*) AS item_count, @measure(matched), @measure(unmatched), @measure(reversal),
    matched_count / item_count AS match_rate
FROM @classified LEFT JOIN countries ON account_number = gl_number
GROUP BY currency, ROLLUP (country, gl_number)
