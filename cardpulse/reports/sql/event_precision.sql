SELECT score_date, life_event AS top_event,
    count(*) FILTER (o.top_event = life_event AND group_type = 'treatment') AS offers,
    count(*) FILTER (o.top_event = life_event AND group_type = 'treatment' AND converted = 1) AS conversions,
    conversions / greatest(offers, 1) AS precision_rate, e.target::DOUBLE AS target,
    offers > 0 AND conversions >= e.target * offers AS meets_target
FROM life_events e, offer_conversions o
GROUP BY score_date, life_event, e.target
