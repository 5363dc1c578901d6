WITH scored AS (
    SELECT customer_id, recency_days, frequency, monetary,
        6 - ntile(5) OVER (ORDER BY recency_days, customer_id)::INT AS r_score,
        ntile(5) OVER (ORDER BY frequency, customer_id)::INT AS f_score,
        ntile(5) OVER (ORDER BY monetary, customer_id)::INT AS m_score
    FROM rfm_raw
)
SELECT *, concat(r_score, f_score, m_score) AS rfm_score, r_score + f_score + m_score AS rfm_combined
FROM scored
