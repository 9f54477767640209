@items,
free_1 AS (FROM items),
@pair_by_rank(1),
free_2 AS (FROM left_by_1),
@pair_by_rank(2),
free_3 AS (FROM left_by_2),
@pair_by_rank(3),
pairs AS (FROM pairs_1 UNION ALL FROM pairs_2 UNION ALL FROM pairs_3)
