SELECT customer_id, count(DISTINCT channel) AS distinct_channels_30d,
    [1, 1.15, 1.3, 1.45][least(distinct_channels_30d, 3) + 1]::DOUBLE AS channel_multiplier
FROM engagement_events, settings
WHERE event_time >= as_of - 30
GROUP BY customer_id
