SELECT customer_id, as_of AS score_date, top_event, recommended_product,
    if(('0x' || md5(concat('42:', as_of, ':', customer_id))[:8])::BIGINT < 0.8 * 2 ** 32, 'treatment', 'control')
        AS group_type
FROM event_recommendation, settings
WHERE top_event IS NOT NULL
