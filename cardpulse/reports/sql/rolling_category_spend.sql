SELECT seq_no, txn_id, customer_id, merchant_category, txn_date, amount,
    sum(amount) OVER (
        PARTITION BY customer_id, merchant_category ORDER BY txn_date RANGE INTERVAL 90 DAYS PRECEDING
    )::DECIMAL(22, 2) AS rolling_90d_spend
FROM eligible_transactions
