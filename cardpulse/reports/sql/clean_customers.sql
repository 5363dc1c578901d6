SELECT * REPLACE (created_at::DATE AS created_at)
FROM customers_raw
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY seq_no) = 1
