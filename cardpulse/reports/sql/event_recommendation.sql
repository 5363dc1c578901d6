SELECT customer_id, winner.life_event AS top_event, product AS recommended_product,
    if(qualified_count > 1, 1, 0) AS conflict_flag,
    CASE decided_by
        WHEN 'only' THEN 'Only event at or over its threshold: ' || winner.with_score
        WHEN 'gap' THEN 'Score gap rule: ' || winner.with_score
            || ' is more than 15 points ahead of ' || by_score[2].with_score
        WHEN 'recency' THEN 'Recency rule: the last purchase for ' || winner.with_date
            || ' came after that for ' || by_date[2].with_date
        WHEN 'priority' THEN 'Business priority rule: ' || winner.life_event || ' goes first among ' || close_group
    END AS arbitration_reason
FROM life_event_scores
LEFT JOIN event_contests USING (customer_id)
LEFT JOIN life_events ON life_events.life_event = winner.life_event
