SELECT customer_id, sum(amount)::DECIMAL(22, 2) AS total_spend,
    ['LOW', 'MEDIUM', 'HIGH'][ntile(3) OVER (ORDER BY sum(amount), customer_id)] AS spend_cohort
FROM eligible_transactions
GROUP BY customer_id
