-- The winning change of each transaction id, among the delivered lines that a load would accept.
WITH delivered AS (
    SELECT *, line_id AS seq_no FROM transaction_file_ingest WHERE reject_reason IS NULL
)
SELECT txn_id, customer_id, merchant_id, merchant_category, amount, txn_date, txn_city, channel, status
FROM (WITH transactions_raw AS (FROM delivered) FROM {screened_transactions})
WHERE coalesce(reason, 'duplicate') = 'duplicate' AND amount IS NOT NULL
    AND lower(channel) IN ('online', 'in_store', 'contactless', 'international')
    AND lower(status) IN ('completed', 'pending', 'reversed')
    AND customer_id IN (SELECT customer_id FROM loaded_customers)
    AND merchant_id IN (SELECT merchant_id FROM loaded_merchants)
QUALIFY line_id = max(line_id) OVER (PARTITION BY txn_id)
