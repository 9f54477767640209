WITH @labelled, @any_rule
SELECT DISTINCT side, row_id, i.account, i.amount, matching_rule, match_status
FROM labelled i JOIN with_status USING (side, row_id)
WHERE is_open <> (match_status = 'Unmatched')
