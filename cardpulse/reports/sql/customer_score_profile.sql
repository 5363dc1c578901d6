SELECT customer_id, age, city, income_band, card_type, r_score, f_score, m_score, rfm_combined, segment AS rfm_segment,
    home_score, relocation_score, marriage_score, child_score, edu_score, top_event,
    opportunity_score AS life_event_score, recommended_product, conflict_flag,
    velocity_score, velocity_label, velocity_weight, engagement_multiplier, channel_multiplier
FROM clean_customers
LEFT JOIN customer_rfm USING (customer_id)
LEFT JOIN customer_scores USING (customer_id)
LEFT JOIN customer_velocity USING (customer_id)
WHERE opted_out = 0
