-- Within one batch the lowest id is passed on; across batches, that of the first batch to bring the line.
SELECT nostro_account, bank_transaction_ref, transaction_ref, institution_ref, value_date, amount, description,
    min(swift_id) AS swift_id
FROM swift_feed
GROUP BY ALL
