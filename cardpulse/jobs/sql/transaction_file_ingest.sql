WITH split AS (
    SELECT *, regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){9}') AS is_well_formed,
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda field: nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
        ) AS fields
    FROM transaction_files
    WHERE line_no <> 1 AND line_text <> ''
), judged AS (
    SELECT *, CASE
        WHEN NOT is_well_formed THEN 'malformed'
        WHEN len(list_filter(fields[:3], lambda id:
                id IS NOT NULL AND (NOT regexp_full_match(id, '[0-9]+') OR try_cast(id AS BIGINT) IS NULL))) > 0
            OR NOT regexp_full_match(fields[5], '-?[0-9]{1,10}([.][0-9]{1,2})?') THEN 'bad_number'
        WHEN fields[1] IS NULL THEN 'missing_id'
    END AS reject_reason, if(reject_reason IS NULL, fields, NULL) AS f
    FROM split
)
SELECT line_id, file_name, line_no, f[1]::BIGINT AS txn_id, f[2]::BIGINT AS customer_id, f[3]::BIGINT AS merchant_id,
    f[4] AS merchant_category, f[5]::DECIMAL(12, 2) AS amount, f[6] AS txn_date, f[7] AS txn_city, f[8] AS channel,
    f[9] AS status, reject_reason
FROM judged
