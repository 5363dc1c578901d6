SELECT customer_id, life_event_tag, max(txn_date) AS latest_date
FROM eligible_transactions
JOIN clean_merchants USING (merchant_id)
JOIN merchant_categories USING (category_id)
GROUP BY ALL
