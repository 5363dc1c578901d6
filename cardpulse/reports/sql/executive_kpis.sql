SELECT coalesce(sum(increment) FILTER (converted = 1), 0)::DECIMAL(22, 2) AS realized_spend,
    (realized_spend * 1.25)::DECIMAL(22, 2) AS projected_spend,
    coalesce(avg((converted = 1)::INT) FILTER (group_type = 'treatment'), 0) AS treatment_rate,
    coalesce(avg((converted = 1)::INT) FILTER (group_type = 'control'), 0) AS control_rate,
    if(control_rate = 0, 0, (treatment_rate - control_rate) / control_rate) AS uplift
FROM offer_conversions
LEFT JOIN life_events ON life_event = top_event
