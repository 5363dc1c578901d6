SELECT score_date,
    sum(if(group_type = 'treatment', offers, 0))::BIGINT AS treatment_offers,
    sum(if(group_type = 'treatment', conversions, 0))::BIGINT AS treatment_conversions,
    sum(if(group_type = 'control', offers, 0))::BIGINT AS control_offers,
    sum(if(group_type = 'control', conversions, 0))::BIGINT AS control_conversions,
    treatment_conversions / greatest(treatment_offers, 1) AS treatment_rate,
    control_conversions / greatest(control_offers, 1) AS control_rate,
    if(control_rate = 0, 0, (treatment_rate - control_rate) / control_rate) AS uplift,
    sum(if(group_type = 'treatment', s.incremental_spend, 0))::DECIMAL(22, 2) AS incremental_spend,
    (sum(if(group_type = 'treatment', s.incremental_spend, 0)) * 1.25)::DECIMAL(22, 2) AS projected_spend
FROM conversion_stats s
GROUP BY score_date
