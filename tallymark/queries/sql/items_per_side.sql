SELECT g.gl_number, g.side, count(item_id) AS item_count
FROM (SELECT DISTINCT gl_number, sides.side FROM consolidated_ledger, @sides) g
LEFT JOIN consolidated_ledger i ON i.gl_number = g.gl_number AND i.side = g.side
GROUP BY ALL
