-- Every month against the customer's earlier ones. scatter is n squared times their variance, in whole cents.
WITH sums AS (
    SELECT *, count(*) OVER earlier AS n, sum(cents) OVER earlier AS total, sum(cents * cents) OVER earlier AS squares
    FROM (SELECT *, (monthly_spend * 100)::HUGEINT AS cents FROM monthly_spend)
    WINDOW earlier AS (PARTITION BY customer_id ORDER BY month_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT customer_id, month_start, monthly_spend AS current_spend, n,
    (((2 * total + n) // nullif(2 * n, 0))::DECIMAL(24, 0) * 0.01)::DECIMAL(22, 2) AS mean,
    n * squares - total * total AS scatter, n * cents - total AS excess
FROM sums
