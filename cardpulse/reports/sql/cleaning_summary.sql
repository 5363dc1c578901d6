WITH counts (table_name, raw_rows, clean_rows) AS (
    SELECT 'customers', (SELECT count(*) FROM customers_raw), count(*) FROM clean_customers
    UNION ALL SELECT 'merchants', (SELECT count(*) FROM merchants_raw), count(*) FROM clean_merchants
    UNION ALL SELECT 'transactions', (SELECT count(*) FROM transactions_raw), count(*) FROM clean_transactions
    UNION ALL SELECT 'offer_views', (SELECT count(*) FROM offer_views_raw), count(*) FROM clean_offer_views
    UNION ALL SELECT 'email_opens', (SELECT count(*) FROM email_opens_raw), count(*) FROM clean_email_opens
    UNION ALL SELECT 'campaign_clicks', (SELECT count(*) FROM campaign_clicks_raw), count(*) FROM clean_campaign_clicks
    UNION ALL
    SELECT 'reward_redemptions', (SELECT count(*) FROM reward_redemptions_raw), count(*) FROM clean_reward_redemptions
)
SELECT *, raw_rows - clean_rows AS excluded_rows,
    coalesce((20000 * excluded_rows + raw_rows) // nullif(2 * raw_rows, 0) * 0.01, 0)::DECIMAL(5, 2) AS error_pct
FROM counts
