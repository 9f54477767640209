WITH @labelled
SELECT side, row_id, dc_amount, currency, matching_rule FROM labelled WHERE by_1
