-- The three tables that dashboards query in a database, each reduced to its score and label.
SELECT 'customer_rfm' AS table_name, customer_id, score_date, rfm_combined::DOUBLE AS score, segment AS label
FROM customer_rfm
UNION ALL
SELECT 'customer_velocity', customer_id, score_date, velocity_score, velocity_label FROM customer_velocity
UNION ALL
SELECT 'customer_priority', customer_id, score_date, priority_index, action_tier FROM customer_priority
