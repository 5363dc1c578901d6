-- For customers with a qualified event: the candidates in each order that arbitration looks at.
WITH qualified AS (
    SELECT s.customer_id, life_event, score, place, priority, latest_date,
        max(score) OVER (PARTITION BY s.customer_id) - score <= 15 AS is_close,
        printf('%s (%.1f)', life_event, score) AS with_score,
        concat(life_event, ' (', latest_date, ')') AS with_date
    FROM scores_by_event s
    JOIN life_events USING (life_event)
    LEFT JOIN signal_recency r ON r.customer_id = s.customer_id AND r.life_event_tag = life_event
    WHERE score >= threshold
)
SELECT customer_id, count(*)::INT AS qualified_count,
    list(qualified ORDER BY score DESC, place) AS by_score,
    list(qualified ORDER BY latest_date DESC NULLS LAST, place) FILTER (is_close) AS by_date,
    list(qualified ORDER BY priority) FILTER (is_close) AS by_priority,
    string_agg(with_score, ', ' ORDER BY place) FILTER (is_close) AS close_group,
    CASE
        WHEN count(*) = 1 THEN 'only'
        WHEN len(by_date) = 1 THEN 'gap'
        WHEN by_date[1].latest_date > coalesce(by_date[2].latest_date, '-infinity') THEN 'recency'
        ELSE 'priority'
    END AS decided_by,
    if(decided_by = 'priority', by_priority[1], by_date[1]) AS winner
FROM qualified
GROUP BY customer_id
