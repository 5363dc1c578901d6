SELECT 'email_opens' AS table_name, open_id AS event_id, customer_id, opened_at AS event_time,
    offer_category AS category, campaign_id, NULL AS channel, device_type,
    NULL AS points_redeemed, NULL AS dollar_value, seq_no
FROM clean_email_opens
UNION ALL
SELECT 'campaign_clicks', click_id, customer_id, clicked_at,
    offer_category, campaign_id, channel, NULL, NULL, NULL, seq_no
FROM clean_campaign_clicks
UNION ALL
SELECT 'reward_redemptions', redemption_id, customer_id, redeemed_at,
    redemption_category, NULL, NULL, NULL, points_redeemed, dollar_value, seq_no
FROM clean_reward_redemptions
