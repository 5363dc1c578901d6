SELECT * REPLACE (date_trunc('second', opened_at) AS opened_at)
FROM email_opens_raw
QUALIFY row_number() OVER (PARTITION BY open_id ORDER BY seq_no) = 1
