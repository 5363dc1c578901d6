WITH readings AS (
    SELECT created_at::DATE AS arrived, day, coalesce(try_strptime(txn_date, '%d/%m/%Y')::DATE, day) AS day_first,
        CASE
            WHEN reason = 'unparseable_date' THEN 'unparseable'
            WHEN txn_date LIKE '%-%' THEN 'iso'
            WHEN day <> day_first THEN 'ambiguous'
            ELSE 'unambiguous'
        END AS date_format
    FROM screened_transactions
)
SELECT date_format, count(*) AS row_count,
    count(*) FILTER (abs(arrived - day) < abs(arrived - day_first)) AS nearer_month_first,
    count(*) FILTER (abs(arrived - day) > abs(arrived - day_first)) AS nearer_day_first
FROM readings
GROUP BY date_format
