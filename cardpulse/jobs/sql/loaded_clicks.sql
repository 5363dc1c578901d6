-- The raw rows behind those that a warehouse load accepts.
FROM campaign_clicks_raw WHERE seq_no IN (SELECT seq_no FROM accepted_rows WHERE table_name = 'campaign_clicks')
