SELECT customer_id, date_trunc('month', txn_date)::DATE AS month_start, count(*) AS txn_count,
    sum(amount)::DECIMAL(22, 2) AS monthly_spend,
    ((((sum(amount) * 200)::HUGEINT + count(*)) // (2 * count(*)))::BIGINT * 0.01)::DECIMAL(22, 2) AS avg_txn_value
FROM aged_transactions
WHERE amount > 0 AND txn_date >= as_of - INTERVAL 7 MONTHS
GROUP BY ALL
