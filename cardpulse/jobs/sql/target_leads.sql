SELECT customer_id, age, city, card_type, top_event, recommended_product, opportunity_score, channel_multiplier,
    row_number() OVER (PARTITION BY recommended_product ORDER BY opportunity_score DESC, customer_id) AS lead_rank
FROM customer_scores
JOIN clean_customers USING (customer_id)
WHERE top_event IS NOT NULL
