WITH steps AS (
    SELECT offer_category, lower(channel) AS channel, 'view' AS step, customer_id, was_clicked FROM clean_offer_views
    UNION ALL
    SELECT offer_category, 'email', 'open', NULL, NULL FROM clean_email_opens
    UNION ALL
    SELECT offer_category, lower(channel), 'click', NULL, NULL FROM clean_campaign_clicks
)
SELECT offer_category, channel, count(*) FILTER (step = 'view') AS view_count, count(DISTINCT customer_id) AS viewers,
    count(*) FILTER (was_clicked = 1) AS clicked_views, count(*) FILTER (step = 'open') AS open_count,
    count(*) FILTER (step = 'click') AS click_count, clicked_views / greatest(view_count, 1) AS click_rate
FROM steps
GROUP BY offer_category, channel
