WITH @one_to_one
SELECT gl_id, swift_id, matching_rule, dc_amount, currency FROM pairs
UNION ALL
SELECT if(side = 'NOSTRO_GL', row_id, NULL), if(side = 'NOSTRO_GL', NULL, row_id), 'Unmatched', dc_amount, currency
FROM left_by_3
