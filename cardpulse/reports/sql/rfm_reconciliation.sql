SELECT *, count(*) AS customer_count
FROM (
    SELECT unnest(['R', 'F', 'M']) AS measure, unnest([j.r_score, j.f_score, j.m_score]) AS job_score,
        unnest([d.r_score, d.f_score, d.m_score]) AS dashboard_score
    FROM customer_rfm j
    JOIN rfm_equal_groups d USING (customer_id)
)
GROUP BY ALL
