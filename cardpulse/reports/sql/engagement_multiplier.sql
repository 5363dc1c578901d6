WITH folded AS (
    SELECT customer_id, offer_category, count(*) AS events,
        list_reduce(
            list_prepend(0::DOUBLE, list(event_value::DOUBLE ORDER BY event_time, event_value)),
            lambda so_far, latest: 0.5 * latest + 0.5 * so_far
        ) AS average
    FROM engagement_events
    GROUP BY customer_id, offer_category
), cells AS (
    SELECT DISTINCT customer_id, unnest(['home', 'travel', 'lifestyle', 'rewards', 'education']) AS offer_category
    FROM engagement_events
)
SELECT customer_id, offer_category, coalesce(events, 0) AS event_count, coalesce(average, 0) AS ewma,
    printf('%.3f', least(0.5 + ewma, 2))::DOUBLE AS multiplier
FROM cells
LEFT JOIN folded USING (customer_id, offer_category)
