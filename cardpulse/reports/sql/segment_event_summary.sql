SELECT rfm_segment, top_event AS life_event, count(*) AS customer_count,
    (((sum((priority_index * 100)::BIGINT) + 5 * count(*)) // (10 * count(*)))::INT * 0.1)::DECIMAL(4, 1)
        AS avg_priority_index,
    (((sum((life_event_score * 100)::BIGINT) + 5 * count(*)) // (10 * count(*)))::INT * 0.1)::DECIMAL(4, 1)
        AS avg_life_event_score
FROM customer_priority
WHERE top_event IS NOT NULL AND rfm_segment IS NOT NULL
GROUP BY ALL
