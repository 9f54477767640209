WITH @directed_items
SELECT side, item_id, dr_cr, if(dr_cr = 'Dr', amount, 0) AS debit_amount, if(dr_cr = 'Cr', amount, 0) AS credit_amount
FROM directed_items
