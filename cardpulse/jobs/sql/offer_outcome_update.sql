FROM (
    WITH customers_raw AS (FROM loaded_customers), merchants_raw AS (FROM loaded_merchants),
        transactions_raw AS (FROM loaded_transactions),
        email_opens_raw AS (FROM loaded_opens), campaign_clicks_raw AS (FROM loaded_clicks), sent AS (
        FROM (WITH settings AS (SELECT DATE '2026-04-05' AS as_of) FROM {ab_assignment})
        UNION ALL
        FROM (WITH settings AS (SELECT DATE '2026-05-05' AS as_of) FROM {ab_assignment})
    )
    SELECT o.customer_id, score_date, top_event, recommended_product, score_date + TIME '08:00' AS offer_sent_at,
        (count(txn_date) > 0)::INT AS converted, min(txn_date)::TIMESTAMP AS converted_at,
        min(txn_date - score_date)::INT AS conversion_window_days,
        count(txn_date) > 0 OR min(score_date) + 60 <= DATE '2026-06-05' AS is_final, group_type
    FROM sent o
    LEFT JOIN {event_purchases} p
        ON p.customer_id = o.customer_id AND life_event_tag = top_event
        AND txn_date BETWEEN score_date + 1 AND score_date + 60
    GROUP BY ALL
)
