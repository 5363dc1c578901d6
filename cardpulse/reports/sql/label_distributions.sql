SELECT 'segment' AS dimension, segment AS label, count(*) AS customer_count FROM customer_rfm GROUP BY ALL
UNION ALL
SELECT 'velocity_label', velocity_label, count(*) FROM customer_velocity GROUP BY ALL
UNION ALL
SELECT 'action_tier', action_tier, count(*) FROM customer_priority GROUP BY ALL
