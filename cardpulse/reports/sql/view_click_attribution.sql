SELECT click_id, c.customer_id, clicked_at, view_id, offer_id, placement_id,
    date_diff('second', viewed_at, clicked_at) AS seconds_to_click
FROM clean_campaign_clicks c
LEFT JOIN clean_offer_views v
    ON v.customer_id = c.customer_id AND v.offer_category = c.offer_category AND lower(v.channel) = lower(c.channel)
    AND viewed_at BETWEEN clicked_at - INTERVAL 600 SECONDS AND clicked_at
QUALIFY row_number() OVER (PARTITION BY click_id ORDER BY viewed_at DESC, view_id DESC) = 1
