WITH @labelled
SELECT side, row_id, account, currency, amount, matching_rule FROM labelled
