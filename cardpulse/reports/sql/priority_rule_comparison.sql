WITH consenting_transactions AS (
    FROM transactions_raw WHERE customer_id IN (SELECT customer_id FROM clean_customers WHERE opted_out = 0)
), variants AS (
    SELECT 'single_multiplier' AS variant, customer_id, life_event_score, rfm_segment, rfm_combined, velocity_weight,
        1 AS engagement, 1 AS channels
    FROM customer_score_profile
    UNION ALL
    SELECT 'consent_first', customer_id, life_event_score, segment, ranked.rfm_combined, velocity_weight,
        engagement_multiplier, channel_multiplier
    FROM customer_score_profile
    LEFT JOIN (WITH transactions_raw AS (FROM consenting_transactions) FROM {customer_rfm}) ranked USING (customer_id)
), indexed AS (
    SELECT variant, customer_id, printf('%.2f', if(
        coalesce(life_event_score, 0) = 0,
        coalesce(rfm_combined, 3) * 3 * coalesce(velocity_weight, 1),
        life_event_score * coalesce(weight, 1) * coalesce(velocity_weight, 1) * engagement * channels
    ))::DOUBLE AS variant_index
    FROM variants
    LEFT JOIN segment_weights USING (rfm_segment)
)
SELECT variant, action_tier AS default_tier,
    ['LOW', 'MEDIUM', 'HIGH', 'IMMEDIATE'][1 + least(floor(variant_index / 25), 3)::INT] AS variant_tier,
    count(*) AS customer_count
FROM indexed
JOIN customer_priority USING (customer_id)
GROUP BY ALL
