SELECT segment, redemption_category, count(*) AS redemption_count, count(DISTINCT customer_id) AS customer_count,
    coalesce(sum(points_redeemed), 0)::BIGINT AS total_points,
    coalesce(sum(dollar_value), 0)::DECIMAL(22, 2) AS total_value
FROM clean_reward_redemptions
JOIN clean_customers USING (customer_id)
LEFT JOIN customer_rfm USING (customer_id)
WHERE opted_out = 0
GROUP BY ALL
