WITH entries AS (
    SELECT customer_id, opt_out_id, opted_out_at, opt_out_channel, reinstated_at
    FROM opt_out_requests
    QUALIFY row_number() OVER (PARTITION BY opt_out_id ORDER BY seq_no DESC) = 1
        AND customer_id IS NOT NULL AND opted_out_at IS NOT NULL
    UNION ALL BY NAME
    FROM opt_out_registry
)
SELECT *, reinstated_at IS NULL AS is_blocked
FROM entries
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY opted_out_at DESC NULLS LAST, opt_out_id DESC NULLS LAST
) = 1
