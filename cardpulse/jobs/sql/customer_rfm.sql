WITH ranked AS (
    SELECT *, greatest(count(*) OVER () - 1, 1) AS steps,
        row_number() OVER (ORDER BY recency_days, customer_id) - 1 AS r,
        row_number() OVER (ORDER BY frequency, customer_id) - 1 AS f,
        row_number() OVER (ORDER BY monetary, customer_id) - 1 AS m
    FROM rfm_raw
)
SELECT customer_id, as_of AS score_date, recency_days, frequency, monetary,
    6 - greatest(1, ceil(5 * r / steps))::INT AS r_score,
    greatest(1, ceil(5 * f / steps))::INT AS f_score,
    greatest(1, ceil(5 * m / steps))::INT AS m_score,
    concat(r_score, f_score, m_score) AS rfm_score, r_score + f_score + m_score AS rfm_combined,
    -- The segments as a grid, with a row per R score and a column per F score.
    [
        ['Lost', 'Hibernating', 'At Risk', 'Cannot Lose', 'Cannot Lose'],
        ['Hibernating', 'Hibernating', 'At Risk', 'Cannot Lose', 'Cannot Lose'],
        ['Promising', 'Promising', 'At Risk', 'Loyal', 'Loyal'],
        ['New Customer', 'Potential Loyalist', 'Potential Loyalist', 'Loyal', 'Loyal'],
        ['New Customer', 'Potential Loyalist', 'Potential Loyalist', 'Loyal', 'Champions']
    ][r_score][f_score] AS segment
FROM ranked, settings
