-- The cleaned rows that a warehouse load accepts, by table and seq_no.
WITH sound AS (
    SELECT table_name, seq_no FROM broken_constraints GROUP BY ALL HAVING NOT bool_or(is_broken AND rule <> 'unique')
), customers AS (
    SELECT customer_id, seq_no FROM clean_customers JOIN sound USING (seq_no) WHERE table_name = 'customers'
), merchants AS (
    SELECT merchant_id, seq_no FROM clean_merchants JOIN sound USING (seq_no) WHERE table_name = 'merchants'
), logs AS (
    SELECT table_name, seq_no, customer_id FROM clean_engagement_logs
    UNION ALL
    SELECT 'offer_views', seq_no, customer_id FROM clean_offer_views
)
SELECT 'customers' AS table_name, seq_no FROM customers
UNION ALL
SELECT 'merchants', seq_no FROM merchants
UNION ALL
SELECT table_name, seq_no FROM logs JOIN sound USING (table_name, seq_no) SEMI JOIN customers USING (customer_id)
UNION ALL
SELECT 'transactions', min(seq_no)
FROM clean_transactions
JOIN sound USING (seq_no)
SEMI JOIN customers USING (customer_id)
SEMI JOIN merchants USING (merchant_id)
WHERE table_name = 'transactions'
GROUP BY txn_id
