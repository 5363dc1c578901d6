SELECT txn_id, customer_id, merchant_id,
    if(is_known_category, merchant_category, 'UNCATEGORISED') AS merchant_category,
    amount, day AS txn_date, txn_city, channel, status, created_at, seq_no
FROM screened_transactions
WHERE reason IS NULL
