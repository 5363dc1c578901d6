WITH delivered AS (
    SELECT *, line_id AS seq_no FROM transaction_file_ingest WHERE reject_reason IS NULL
), versions AS (
    SELECT * EXCLUDE created_at, NULL::BIGINT AS line_id FROM clean_transactions
    UNION ALL
    SELECT txn_id, customer_id, merchant_id, if(is_known_category, merchant_category, 'UNCATEGORISED'),
        amount, day, txn_city, channel, status, NULL, line_id
    FROM (WITH transactions_raw AS (FROM delivered) FROM {screened_transactions})
    WHERE coalesce(reason, 'duplicate') = 'duplicate'
)
SELECT * EXCLUDE (seq_no, line_id), date_trunc('month', txn_date)::DATE AS txn_month, line_id
FROM versions
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY line_id DESC NULLS LAST, seq_no) = 1
