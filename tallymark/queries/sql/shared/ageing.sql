aged AS (
    SELECT g.gl_number, g.currency, g.side,
        count(*) FILTER (bucket = '0-5') AS days_0_5_count,
        coalesce(sum(dc_amount) FILTER (bucket = '0-5'), 0) AS days_0_5_value,
        count(*) FILTER (bucket = '6-27') AS days_6_27_count,
        coalesce(sum(dc_amount) FILTER (bucket = '6-27'), 0) AS days_6_27_value,
        count(*) FILTER (bucket = '28-59') AS days_28_59_count,
        coalesce(sum(dc_amount) FILTER (bucket = '28-59'), 0) AS days_28_59_value,
        count(*) FILTER (bucket = '60+') AS days_60_plus_count,
        coalesce(sum(dc_amount) FILTER (bucket = '60+'), 0) AS days_60_plus_value,
        count(bucket) AS total_count,
        coalesce(sum(dc_amount) FILTER (bucket IS NOT NULL), 0) AS total_value
    FROM (SELECT DISTINCT gl_number, currency, sides.side FROM $1, @sides WHERE gl_number IS NOT NULL) g
    LEFT JOIN (SELECT *, @bucket(ageing) AS bucket FROM $1 WHERE matching_status = 'UNMATCHED') i
        ON i.gl_number = g.gl_number AND i.currency = g.currency AND i.side = g.side
    GROUP BY ALL
)
