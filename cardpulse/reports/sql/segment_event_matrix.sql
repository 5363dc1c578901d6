SELECT rfm_segment,
    max(if(life_event = 'home_purchase', avg_priority_index, 0.0)) AS home_purchase,
    max(if(life_event = 'relocation', avg_priority_index, 0.0)) AS relocation,
    max(if(life_event = 'marriage', avg_priority_index, 0.0)) AS marriage,
    max(if(life_event = 'new_child', avg_priority_index, 0.0)) AS new_child,
    max(if(life_event = 'higher_education', avg_priority_index, 0.0)) AS higher_education,
    sum(customer_count)::BIGINT AS customer_count
FROM segment_event_summary
GROUP BY rfm_segment
