SELECT conversion_id, life_event, converted, list(strength ORDER BY term) AS strengths,
    least(list_reduce(list(weight * strength ORDER BY term), lambda a, b: a + b), 100) AS score
FROM offer_strengths
GROUP BY conversion_id, life_event, converted
