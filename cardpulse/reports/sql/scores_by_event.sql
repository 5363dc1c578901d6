-- One row per customer and life event with its unrounded score.
SELECT customer_id, life_event,
    least(list_reduce(list(weight * strength ORDER BY term), lambda a, b: a + b), 100) AS score
FROM signal_terms
GROUP BY customer_id, life_event
