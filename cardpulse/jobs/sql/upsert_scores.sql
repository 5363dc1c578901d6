WITH on_time AS (
    FROM transactions_raw WHERE created_at < TIMESTAMP '2026-06-06'
), batches AS (
    SELECT *, 1 AS run_no FROM (WITH settings AS (SELECT DATE '2026-05-05' AS as_of) FROM {customer_rfm})
    UNION ALL
    SELECT *, 2 FROM (WITH transactions_raw AS (FROM on_time) FROM {customer_rfm})
    UNION ALL
    SELECT *, 3 FROM customer_rfm
    WHERE customer_id IN (SELECT customer_id FROM transactions_raw WHERE created_at >= TIMESTAMP '2026-06-06')
)
FROM batches
QUALIFY run_no = max(run_no) OVER (PARTITION BY customer_id, score_date)
