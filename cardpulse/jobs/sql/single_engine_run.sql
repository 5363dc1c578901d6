FROM (
    WITH customers_raw AS (FROM loaded_customers), merchants_raw AS (FROM loaded_merchants),
        transactions_raw AS (FROM loaded_transactions),
        email_opens_raw AS (FROM loaded_opens), campaign_clicks_raw AS (FROM loaded_clicks)
    SELECT customer_id, spend_cohort, rfm_score, segment, top_event, opportunity_score, velocity_score, velocity_weight,
        if(opted_out = 0, printf('%.2f', least(100, if(
            coalesce(opportunity_score, 0) = 0,
            coalesce(rfm_combined, 3) * 3,
            opportunity_score * coalesce(weight, 1) * engagement_multiplier * channel_multiplier
        )))::DOUBLE, NULL) AS priority_index,
        ['LOW', 'MEDIUM', 'HIGH', 'IMMEDIATE', 'IMMEDIATE'][1 + floor(priority_index / 25)::INT] AS action_tier
    FROM {clean_customers}
    LEFT JOIN {customer_features} USING (customer_id)
    LEFT JOIN {customer_rfm} USING (customer_id)
    LEFT JOIN {customer_scores} USING (customer_id)
    LEFT JOIN {customer_velocity} USING (customer_id)
    LEFT JOIN segment_weights ON rfm_segment = segment
)
