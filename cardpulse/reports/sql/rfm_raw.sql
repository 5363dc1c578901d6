SELECT customer_id, max(txn_date) AS last_txn_date, min(days) AS recency_days, count(*) AS frequency,
    sum(amount)::DECIMAL(22, 2) AS monetary
FROM aged_transactions
WHERE amount > 0
GROUP BY customer_id
