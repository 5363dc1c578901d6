SELECT life_event, threshold, count(*) FILTER (score >= threshold) AS flagged,
    count(*) FILTER (score >= threshold AND converted = 1) AS hits,
    hits / greatest(flagged, 1) AS precision_rate, hits / greatest(count(*) FILTER (converted = 1), 1) AS recall_rate
FROM (SELECT life_event, unnest(range(0, 101, 5))::INT AS threshold FROM life_events)
LEFT JOIN scored_offers USING (life_event)
GROUP BY life_event, threshold
