WITH latest AS (
    SELECT *, if(n < 2 OR scatter = 0, 0, excess / sqrt(scatter * n / (n - 1))) AS z
    FROM monthly_baselines
    QUALIFY month_start = max(month_start) OVER (PARTITION BY customer_id)
)
SELECT customer_id, as_of AS score_date, current_spend, if(n < 2, NULL, mean) AS baseline_mean,
    if(n < 2, NULL, round(sqrt(scatter / (n * (n - 1))))::BIGINT * 0.01)::DECIMAL(22, 2) AS baseline_std,
    printf('%.4f', z)::DOUBLE AS velocity_score,
    CASE
        WHEN n < 2 THEN 'Insufficient History'
        WHEN z > 2 THEN 'Strong Positive Anomaly' WHEN z > 1 THEN 'Moderate Increase'
        WHEN z >= -1 THEN 'Normal' WHEN z >= -2 THEN 'Declining' ELSE 'Strong Negative Anomaly'
    END AS velocity_label,
    printf('%.3f', least(greatest(1 + velocity_score * 0.15::DOUBLE, 0.5), 1.5))::DOUBLE AS velocity_weight,
    n + 1 AS months_of_data
FROM latest, settings
