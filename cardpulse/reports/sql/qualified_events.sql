SELECT customer_id, life_event, score, threshold
FROM scores_by_event
JOIN life_events USING (life_event)
WHERE score >= threshold
