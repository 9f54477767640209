WITH @items, @any_rule
SELECT row_id AS swift_id, match_status, count(*) FILTER (match_status = 'Matched') AS counterpart_count
FROM with_status WHERE side = 'NOSTRO_SWIFT' GROUP BY ALL
