@items,
confirmed AS (
    SELECT p.row_id AS gl_id, l.row_id AS swift_id, min(pairing) AS pairing, dc_amount, currency,
        greatest(p.loaded_at, l.loaded_at) AS confirmed_at
    FROM @cited(items) p JOIN @cited(items) l USING (pairing, ref, dc_amount, currency)
    WHERE p.side = 'NOSTRO_GL' AND l.side = 'NOSTRO_SWIFT'
        AND l.loaded_at BETWEEN p.loaded_at - INTERVAL 72 HOURS AND p.loaded_at + INTERVAL 72 HOURS
    GROUP BY ALL
)
