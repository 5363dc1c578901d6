WITH customers AS (
    SELECT score_date, list_sort(list(DISTINCT group_type) FILTER (group_type IN ('treatment', 'control'))) AS groups
    FROM offer_conversions
    GROUP BY score_date, customer_id
)
SELECT score_date, count(*) FILTER (groups = ['treatment']) AS treatment_customers,
    count(*) FILTER (groups = ['control']) AS control_customers, count(*) FILTER (len(groups) = 2) AS customers_in_both,
    treatment_customers / nullif(treatment_customers + control_customers, 0) AS treatment_share,
    (treatment_share - 0.8) * sqrt(treatment_customers + control_customers) / 0.4 AS z_score
FROM customers
GROUP BY score_date
