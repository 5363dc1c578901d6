-- The columns of the lifetime value table that no model decides.
WITH spend AS (
    SELECT customer_id, amount, txn_date FROM eligible_transactions
    UNION ALL
    SELECT customer_id, amount, txn_date FROM transaction_history WHERE lower(status) = 'completed'
), years AS (
    SELECT customer_id, sum(amount) FILTER (as_of - txn_date BETWEEN 365 AND 729) AS earlier,
        sum(amount) FILTER (as_of - txn_date BETWEEN 0 AND 364) AS later
    FROM spend, settings
    WHERE amount > 0
    GROUP BY customer_id
)
SELECT customer_id, segment, top_event, coalesce(earlier, 0) AS prior_spend, coalesce(later, 0) AS actual_spend,
    coalesce((treatment_rate - control_rate) * increment, 0) AS product_gain
FROM clean_customers
LEFT JOIN customer_rfm USING (customer_id)
LEFT JOIN event_recommendation USING (customer_id)
LEFT JOIN years USING (customer_id)
LEFT JOIN ab_significance USING (top_event)
LEFT JOIN life_events ON life_event = top_event
WHERE opted_out = 0
