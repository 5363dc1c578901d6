WITH used AS (
    SELECT customer_id, life_event_tag, signal_weight * CASE signal_type
        WHEN 'spend_scaled' THEN if(spend_threshold > 0, least(sum(amount) / spend_threshold, 1), 0)
        WHEN 'binary' THEN 1
        WHEN 'frequency' THEN if(count(*) = 1, 0.5, 1)
        ELSE 0
    END AS points
    FROM aged_transactions
    JOIN merchant_categories ON merchant_category = category_name
    WHERE is_consenting AND days <= 90 AND life_event_tag <> 'neutral'
    GROUP BY customer_id, life_event_tag, category_id, signal_weight, signal_type, spend_threshold
)
SELECT customer_id, life_event_tag, count(*) AS category_count, least(sum(points), 100) AS score
FROM used
GROUP BY ALL
