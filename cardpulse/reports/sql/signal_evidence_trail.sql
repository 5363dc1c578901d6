SELECT customer_id, life_event, signal, feature_value, weight * strength AS points, weight AS max_points
FROM signal_terms
WHERE strength > 0
