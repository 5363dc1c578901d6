SELECT customer_id, city, card_type, segment, rfm_combined, s.top_event, opportunity_score, velocity_label,
    priority_index, action_tier, s.recommended_product
FROM clean_customers
JOIN customer_rfm USING (customer_id)
JOIN customer_scores s USING (customer_id)
JOIN customer_velocity USING (customer_id)
JOIN customer_priority USING (customer_id)
WHERE segment IN ('Champions', 'Loyal', 'Cannot Lose') AND s.top_event IS NOT NULL
    AND action_tier IN ('IMMEDIATE', 'HIGH')
ORDER BY priority_index DESC, customer_id
LIMIT 50
