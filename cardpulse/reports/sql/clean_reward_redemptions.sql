SELECT * REPLACE (date_trunc('second', redeemed_at) AS redeemed_at)
FROM reward_redemptions_raw
QUALIFY row_number() OVER (PARTITION BY redemption_id ORDER BY seq_no) = 1
