WITH buyers AS (
    SELECT DISTINCT customer_id, life_event_tag AS life_event, true AS bought
    FROM event_purchases
    WHERE txn_date BETWEEN DATE '2026-04-06' AND DATE '2026-06-04'
)
SELECT life_event,
    count(*) FILTER (score >= threshold AND bought) AS true_positives,
    count(*) FILTER (score >= threshold AND bought IS NULL) AS false_positives,
    count(*) FILTER (score < threshold AND bought) AS false_negatives,
    count(*) FILTER (score < threshold AND bought IS NULL) AS true_negatives,
    true_positives / greatest(true_positives + false_positives, 1) AS precision_rate,
    true_positives / greatest(true_positives + false_negatives, 1) AS recall_rate
FROM life_events
LEFT JOIN (WITH settings AS (SELECT DATE '2026-04-05' AS as_of) FROM {scores_by_event}) USING (life_event)
LEFT JOIN buyers USING (customer_id, life_event)
GROUP BY life_event
