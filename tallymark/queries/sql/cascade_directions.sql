WITH @feed_rows
SELECT side, row_id, if(amount < 0, 'Dr', 'Cr') AS dr_cr, dc_amount FROM feed_rows
