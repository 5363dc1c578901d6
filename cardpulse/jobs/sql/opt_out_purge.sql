WITH stored AS (
    SELECT 'customer_features' AS table_name, customer_id FROM customer_features
    UNION ALL SELECT 'customer_rfm', customer_id FROM customer_rfm
    UNION ALL SELECT 'customer_scores', customer_id FROM customer_scores
    UNION ALL SELECT 'customer_velocity', customer_id FROM customer_velocity
    UNION ALL SELECT 'customer_priority', customer_id FROM customer_priority
    UNION ALL SELECT 'offer_conversions', customer_id FROM offer_conversions
)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (is_blocked) AS rows_deleted,
    rows_before - rows_deleted AS rows_after, count(DISTINCT customer_id) FILTER (is_blocked) AS customers_deleted
FROM stored
LEFT JOIN opt_out_registry_merge USING (customer_id)
GROUP BY table_name
