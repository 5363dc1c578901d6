SELECT date_trunc('month', txn_date)::DATE AS txn_month,
    if(last_day(txn_date) < as_of - INTERVAL 12 MONTHS, 'archive', 'live') AS store,
    count(*) AS txn_count, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount
FROM clean_transactions, settings
GROUP BY ALL
