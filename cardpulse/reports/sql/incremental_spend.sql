SELECT top_event, sum(conversions)::BIGINT AS conversions,
    sum(s.incremental_spend)::DECIMAL(22, 2) AS incremental_spend,
    (sum(s.incremental_spend) * 1.25)::DECIMAL(22, 2) AS projected_spend
FROM conversion_stats s
JOIN life_events ON life_event = top_event
WHERE group_type = 'treatment'
GROUP BY top_event
