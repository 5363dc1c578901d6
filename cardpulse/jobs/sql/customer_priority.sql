SELECT customer_id, (SELECT as_of FROM settings) AS score_date, life_event_score, rfm_segment,
    coalesce(weight, 1) AS rfm_weight, velocity_weight, engagement_multiplier, channel_multiplier,
    printf('%.2f', least(100, if(
        coalesce(life_event_score, 0) = 0,
        coalesce(rfm_combined, 3) * 3 * coalesce(velocity_weight, 1),
        life_event_score * rfm_weight * coalesce(velocity_weight, 1) * engagement_multiplier * channel_multiplier
    )))::DOUBLE AS priority_index,
    top_event, recommended_product,
    ['LOW', 'MEDIUM', 'HIGH', 'IMMEDIATE'][1 + least(floor(priority_index / 25), 3)::INT] AS action_tier
FROM customer_score_profile
LEFT JOIN segment_weights USING (rfm_segment)
