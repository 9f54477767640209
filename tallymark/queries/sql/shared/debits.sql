coalesce(sum(total_debit) FILTER (is_$1), 0) AS debit_$1_amount,
    count(*) FILTER (is_$1 AND total_debit > 0) AS debit_$1_count
