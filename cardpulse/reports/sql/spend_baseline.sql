WITH months AS (
    SELECT *, (monthly_spend * 100)::HUGEINT AS cents
    FROM monthly_spend, settings
    WHERE month_start < date_trunc('month', as_of)
)
SELECT customer_id,
    (((2 * sum(cents) + count(*)) // (2 * count(*)))::BIGINT * 0.01)::DECIMAL(22, 2) AS baseline_mean,
    (round(sqrt(count(*) * sum(cents * cents) - sum(cents) * sum(cents)) / count(*))::BIGINT * 0.01)::DECIMAL(22, 2)
        AS baseline_std,
    min(monthly_spend) AS baseline_min, max(monthly_spend) AS baseline_max, count(*) AS months_in_baseline
FROM months
GROUP BY customer_id
HAVING count(*) >= 3
