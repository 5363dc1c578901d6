WITH weighted AS (
    SELECT a.customer_id, top_score,
        if(top_event IS NULL, 1, coalesce(multiplier, 0.5)) AS engagement_multiplier,
        if(top_event IS NULL, 1, coalesce(channel_multiplier, 1)) AS channel_multiplier
    FROM event_arbitration a
    LEFT JOIN life_events e ON life_event = top_event
    LEFT JOIN engagement_multiplier m ON m.customer_id = a.customer_id AND m.offer_category = e.offer_category
    LEFT JOIN channel_diversity c ON c.customer_id = a.customer_id
), shown AS (
    SELECT customer_id, round(COLUMNS(* EXCLUDE customer_id)::VARCHAR::DECIMAL(38, 25), 1)::DOUBLE
    FROM life_event_scores
)
SELECT customer_id, (SELECT as_of FROM settings) AS score_date, shown.* EXCLUDE customer_id,
    top_event, engagement_multiplier, channel_multiplier,
    printf('%.1f', least(coalesce(top_score, 0) * engagement_multiplier * channel_multiplier, 100))::DOUBLE
        AS opportunity_score,
    recommended_product, conflict_flag, arbitration_reason
FROM shown
JOIN weighted USING (customer_id)
JOIN event_recommendation USING (customer_id)
