SELECT score_date, group_type, top_event, count(*) AS offers, count(*) FILTER (converted = 1) AS conversions,
    (conversions * coalesce(max(increment), 0))::DECIMAL(22, 2) AS incremental_spend
FROM offer_conversions
LEFT JOIN life_events ON life_event = top_event
GROUP BY score_date, group_type, top_event
