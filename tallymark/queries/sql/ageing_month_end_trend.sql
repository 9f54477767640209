-- The date travels inside the currency, which keeps each date's cascade apart.
WITH @items,
known AS (
    SELECT * REPLACE (currency || ' ' || as_of AS currency), currency AS own_currency, as_of - value_date AS age
    FROM (SELECT *, CAST(unnest(['2024-01-31', '2024-02-29', '2024-03-31', '2024-04-30']) AS date) AS as_of FROM items)
    WHERE CAST(loaded_at AS date) <= as_of
),
@cascade(known)
SELECT as_of, own_currency AS currency, side, coalesce(@bucket(age), 'none') AS age_bucket, count(*) AS item_count,
    coalesce(sum(dc_amount), 0) AS dc_amount
FROM known_labelled
WHERE matching_rule = 'Unmatched'
GROUP BY ALL
