SELECT segment, count(*) AS customer_count,
    (((sum(monetary) * 100)::HUGEINT + 50 * count(*)) // (100 * count(*)))::DECIMAL(22, 0) AS avg_monetary,
    ((2 * sum(recency_days) + count(*)) // (2 * count(*)))::DECIMAL(12, 0) AS avg_recency_days,
    (((20 * sum(frequency) + count(*)) // (2 * count(*)))::BIGINT * 0.1)::DECIMAL(18, 1) AS avg_frequency,
    (((2000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ()))::BIGINT * 0.1)::DECIMAL(4, 1)
        AS pct_of_total
FROM customer_rfm
GROUP BY segment
