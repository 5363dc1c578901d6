-- Raw transactions with their parsed date and the first rule that excludes them.
WITH parsed AS (
    SELECT *, CASE
        WHEN regexp_full_match(txn_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(txn_date, '%Y-%m-%d')
        WHEN regexp_full_match(txn_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN coalesce(try_strptime(txn_date, '%m/%d/%Y'), try_strptime(txn_date, '%d/%m/%Y'))
    END::DATE AS day
    FROM transactions_raw
)
SELECT *, CASE
    WHEN day IS NULL OR year(day) < 1 THEN 'unparseable_date'
    WHEN day > (SELECT as_of FROM settings) THEN 'future_date'
    WHEN amount < 0 THEN 'negative_amount'
    WHEN row_number() OVER purchase > 1 THEN 'duplicate'
END AS reason, min(seq_no) OVER purchase AS first_seq_no,
    coalesce(merchant_category IN (SELECT category_name FROM merchant_categories), false) AS is_known_category
FROM parsed
WINDOW purchase AS (PARTITION BY customer_id, merchant_id, amount, day ORDER BY seq_no)
