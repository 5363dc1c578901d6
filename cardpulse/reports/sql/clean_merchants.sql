SELECT *
FROM merchants_raw
QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY seq_no) = 1
