SELECT recommended_product, top_event, count(*) AS customer_count, count(*) / sum(count(*)) OVER () AS share
FROM event_recommendation
WHERE recommended_product IS NOT NULL
GROUP BY recommended_product, top_event
