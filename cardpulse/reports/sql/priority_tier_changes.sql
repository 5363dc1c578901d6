SELECT customer_id, o.action_tier AS old_tier, n.action_tier AS new_tier, o.top_event AS old_event,
    n.top_event AS new_event, o.priority_index AS old_index, n.priority_index AS new_index,
    ['down', 'same', 'up'][2 + sign(
        list_position(['LOW', 'MEDIUM', 'HIGH', 'IMMEDIATE'], new_tier)
        - list_position(['LOW', 'MEDIUM', 'HIGH', 'IMMEDIATE'], old_tier)
    )] AS direction
FROM (WITH settings AS (SELECT DATE '2026-05-29' AS as_of) FROM {customer_priority}) o
JOIN {customer_priority} n USING (customer_id)
WHERE o.action_tier <> n.action_tier OR o.top_event IS DISTINCT FROM n.top_event
