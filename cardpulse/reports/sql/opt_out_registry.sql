SELECT customer_id, created_at::TIMESTAMP AS opted_out_at, 'app' AS opt_out_channel, NULL::TIMESTAMP AS reinstated_at
FROM clean_customers
WHERE opted_out = 1
