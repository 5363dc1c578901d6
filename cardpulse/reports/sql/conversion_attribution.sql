SELECT conversion_id, o.customer_id, top_event, group_type, (count(txn_date) > 0)::INT AS purchased,
    min(txn_date) AS first_purchase_date, min(txn_date - day)::INT AS days_to_purchase,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS window_spend
FROM (SELECT *, coalesce(offer_sent_at::DATE, score_date) AS day FROM offer_conversions) o
LEFT JOIN event_purchases p
    ON p.customer_id = o.customer_id AND life_event_tag = top_event AND txn_date BETWEEN day + 1 AND day + 60
GROUP BY ALL
