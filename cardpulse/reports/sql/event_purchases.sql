-- Positive purchases with the life event that their own category is tagged with.
SELECT customer_id, life_event_tag, txn_date, amount
FROM eligible_transactions
JOIN (SELECT DISTINCT category_name, life_event_tag FROM merchant_categories) ON merchant_category = category_name
WHERE amount > 0
