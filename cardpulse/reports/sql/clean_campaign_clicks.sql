SELECT * REPLACE (date_trunc('second', clicked_at) AS clicked_at)
FROM campaign_clicks_raw
QUALIFY row_number() OVER (PARTITION BY click_id ORDER BY seq_no) = 1
