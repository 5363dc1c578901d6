WITH this_month AS (
    SELECT *, excess / sqrt(nullif(scatter, 0)) AS z
    FROM monthly_baselines, settings
    WHERE month_start = date_trunc('month', as_of) AND n > 0
)
SELECT customer_id, current_spend, mean AS baseline_mean,
    (round(sqrt(scatter) / n)::BIGINT * 0.01)::DECIMAL(22, 2) AS baseline_std,
    round(z::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS velocity_z_score,
    CASE
        WHEN z IS NULL THEN 'Stable Spender'
        WHEN z > 2 THEN 'Strong Positive Anomaly' WHEN z > 1 THEN 'Moderate Increase'
        WHEN z >= -1 THEN 'Normal' WHEN z >= -2 THEN 'Declining' ELSE 'Strong Negative Anomaly'
    END AS velocity_label
FROM this_month
