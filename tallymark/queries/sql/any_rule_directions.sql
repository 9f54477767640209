WITH @items
SELECT side, row_id, dr_cr, dc_amount FROM items
