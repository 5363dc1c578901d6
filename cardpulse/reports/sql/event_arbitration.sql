SELECT customer_id, coalesce(qualified_count, 0) AS qualified_count, if(qualified_count > 1, 1, 0) AS conflict_flag,
    winner.life_event AS top_event, winner.score AS top_score, decided_by
FROM life_event_scores
LEFT JOIN event_contests USING (customer_id)
