SELECT merchant_category, count(*) AS txn_count, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS spend, likely_category
FROM screened_transactions
LEFT JOIN (SELECT DISTINCT category_name AS likely_category FROM merchant_categories)
    ON likely_category = upper(trim(merchant_category, ' '))
WHERE reason IS NULL AND NOT is_known_category
GROUP BY ALL
