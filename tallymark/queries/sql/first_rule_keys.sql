WITH @labelled
SELECT DISTINCT ref_1 AS trans_num, dc_amount, currency FROM labelled WHERE by_1
