WITH @labelled
SELECT side, row_id, dc_amount, currency FROM labelled WHERE NOT by_1
