WITH @labelled,
flagged AS (
    SELECT i.side, i.row_id, matching_rule, i.account, i.amount, match_ref IN ('', 'NONREF') AS on_placeholder,
        count(*) FILTER (o.side <> i.side AND o.account = i.account) = 0 AS other_account,
        count(*) FILTER (o.side <> i.side AND o.amount = i.amount) = 0 AS opposite_sign,
        count(*) FILTER (o.side <> i.side) <> count(*) FILTER (o.side = i.side) AS uneven
    FROM labelled i JOIN labelled o USING (matching_rule, match_ref, dc_amount, currency)
    GROUP BY i.side, i.row_id, matching_rule, i.account, i.amount, match_ref
)
SELECT * FROM flagged WHERE on_placeholder OR other_account OR opposite_sign OR uneven
