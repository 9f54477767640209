names AS (
    SELECT name_key, first(account_name ORDER BY side, item_id) AS name FROM $1 GROUP BY name_key
),
numbered AS (
    SELECT side, item_id, account, row_number() OVER (PARTITION BY account ORDER BY side, item_id) AS line_no,
        value_date, currency, dr_cr, amount,
        if(dr_cr = 'Dr', amount, 0) AS debit_amount,
        if(dr_cr = 'Cr', amount, 0) AS credit_amount,
        if(n.name_key IS NULL, 'N/A', n.name) AS account_name,
        count(*) FILTER (dr_cr = 'Cr') OVER section AS total_credit_count,
        coalesce(sum(amount) FILTER (dr_cr = 'Cr') OVER section, 0) AS total_credit_amount,
        count(*) FILTER (dr_cr = 'Dr') OVER section AS total_debit_count,
        coalesce(sum(amount) FILTER (dr_cr = 'Dr') OVER section, 0) AS total_debit_amount
    FROM $1 LEFT JOIN names n ON n.name_key = account
    WHERE account IS NOT NULL
    WINDOW section AS (PARTITION BY account)
),
sections AS (
    SELECT *, CASE WHEN line_no = 1 THEN concat(
        'Account_Number: ', account, '  Account_Name: ', coalesce(account_name, 'None'),
        '  Total_Credit_Count: ', total_credit_count, '  Total_Credit_Amount: ', total_credit_amount,
        '  Total_Debit_Count: ', total_debit_count, '  Total_Debit_Amount: ', total_debit_amount
    ) END AS banner
    FROM numbered
)
