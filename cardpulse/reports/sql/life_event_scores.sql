SELECT customer_id,
    max(score) FILTER (life_event = 'home_purchase') AS home_score,
    max(score) FILTER (life_event = 'relocation') AS relocation_score,
    max(score) FILTER (life_event = 'marriage') AS marriage_score,
    max(score) FILTER (life_event = 'new_child') AS child_score,
    max(score) FILTER (life_event = 'higher_education') AS edu_score
FROM scores_by_event
GROUP BY customer_id
