WITH counts AS (
    SELECT table_name, clean_rows AS offered_rows, count(seq_no) AS loaded_rows
    FROM cleaning_summary
    LEFT JOIN accepted_rows USING (table_name)
    GROUP BY ALL
    UNION ALL
    SELECT 'merchant_categories', count(*), count(*) FROM merchant_categories
    UNION ALL
    SELECT 'opt_out_registry', count(*), count(*)
    FROM clean_customers
    JOIN accepted_rows USING (seq_no)
    WHERE table_name = 'customers' AND opted_out = 1
)
SELECT *, offered_rows - loaded_rows AS rejected_rows FROM counts
