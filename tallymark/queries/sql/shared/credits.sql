coalesce(sum(total_credit) FILTER (is_$1), 0) AS credit_$1_amount,
    count(*) FILTER (is_$1 AND total_credit > 0) AS credit_$1_count
