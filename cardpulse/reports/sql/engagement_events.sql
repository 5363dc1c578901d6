SELECT if(table_name = 'email_opens', 'open', 'click') AS event_type, event_id, customer_id,
    category AS offer_category, if(table_name = 'email_opens', 'email', lower(channel)) AS channel,
    event_time, if(table_name = 'email_opens', 1, 2) AS event_value
FROM clean_engagement_logs, settings
WHERE table_name <> 'reward_redemptions' AND customer_id IS NOT NULL AND event_time::DATE <= as_of
