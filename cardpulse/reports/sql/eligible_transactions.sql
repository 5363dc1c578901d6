SELECT seq_no, txn_id, customer_id, merchant_id, merchant_category, amount, txn_date, txn_city,
    amount > 0 AS is_positive,
    customer_id IN (SELECT customer_id FROM clean_customers WHERE opted_out = 0) AS is_consenting
FROM clean_transactions
WHERE lower(status) = 'completed' AND customer_id IS NOT NULL AND amount IS NOT NULL
