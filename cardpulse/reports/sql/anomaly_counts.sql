UNPIVOT (
    SELECT 'transactions' AS table_name,
        count(*) FILTER (regexp_full_match(txn_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') IS NOT TRUE)
            AS date_formats_corrected,
        count(*) FILTER (reason = 'unparseable_date') AS unparseable_dates,
        count(*) FILTER (reason = 'future_date') AS future_dates,
        count(*) FILTER (reason = 'negative_amount') AS negative_spends,
        count(*) FILTER (coalesce(reason, 'duplicate') = 'duplicate' AND NOT is_known_category) AS invalid_categories,
        count(*) FILTER (reason = 'duplicate') AS duplicates
    FROM screened_transactions
    UNION ALL BY NAME
    SELECT 'offer_views' AS table_name,
        count(*) FILTER (lower(was_clicked) IN ('true', 'false')) AS type_mismatches_resolved,
        count(*) - count(DISTINCT view_id) AS duplicates
    FROM offer_views_raw
) ON COLUMNS(* EXCLUDE table_name) INTO NAME anomaly VALUE row_count
