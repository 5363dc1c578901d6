WITH changes AS (
    FROM accepted_changes
), next_day AS (
    SELECT as_of + 1 AS as_of FROM settings
), totals AS (
    WITH settings AS (FROM next_day)
    SELECT customer_id, count(*) AS n, count(*) FILTER (is_corrected) AS n_corrected, sum(amount) AS amount
    FROM {corrected_transactions}
    GROUP BY customer_id
)
SELECT customer_id, coalesce(n, 0) AS txn_count, coalesce(n_corrected, 0) AS corrected_count,
    coalesce(amount, 0)::DECIMAL(22, 2) AS total_amount, old_index, new_index,
    rfm_segment, top_event, priority_index, action_tier
FROM (WITH settings AS (FROM next_day) FROM {corrected_priority})
LEFT JOIN totals USING (customer_id)
LEFT JOIN correction_rescoring USING (customer_id)
