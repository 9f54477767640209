coalesce(sum(dc_amount) FILTER (is_$1), 0) AS $1_amount, count(*) FILTER (is_$1) AS $1_count
