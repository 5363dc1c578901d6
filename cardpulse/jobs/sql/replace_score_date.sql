SELECT customer_id, score_date, top_event, conflict_flag, opportunity_score, 1 AS run_no
FROM (WITH settings AS (SELECT DATE '2026-05-05' AS as_of) FROM {customer_scores})
UNION ALL
SELECT customer_id, score_date, top_event, conflict_flag, opportunity_score, 3
FROM customer_scores
WHERE customer_id NOT IN (SELECT customer_id FROM opt_out_registry_merge WHERE is_blocked)
