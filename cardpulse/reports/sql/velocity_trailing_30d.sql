WITH spent AS (
    SELECT customer_id, days // 30 AS period, sum(amount) AS spend
    FROM aged_transactions
    WHERE amount > 0 AND days < 210
    GROUP BY ALL
), stats AS (
    SELECT customer_id, coalesce(max(spend) FILTER (period = 0), 0)::DECIMAL(22, 2) AS current_spend,
        count(spend) FILTER (period > 0)::INT AS active_periods,
        avg(coalesce(spend, 0)) FILTER (period > 0) AS baseline_mean,
        stddev_samp(coalesce(spend, 0)) FILTER (period > 0) AS baseline_std,
        if(active_periods < 2 OR baseline_std = 0, 0, (current_spend - baseline_mean) / baseline_std) AS z
    FROM (SELECT DISTINCT customer_id, unnest(range(7)) AS period FROM spent)
    LEFT JOIN spent USING (customer_id, period)
    GROUP BY customer_id
)
SELECT * RENAME (z AS velocity_score), CASE
    WHEN active_periods < 2 THEN 'Insufficient History'
    WHEN z > 2 THEN 'Strong Positive Anomaly' WHEN z > 1 THEN 'Moderate Increase'
    WHEN z >= -1 THEN 'Normal' WHEN z >= -2 THEN 'Declining' ELSE 'Strong Negative Anomaly'
END AS velocity_label
FROM stats
