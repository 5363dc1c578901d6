FROM (WITH settings AS (SELECT DATE '2026-01-05' AS as_of) FROM {customer_priority})
UNION ALL FROM (WITH settings AS (SELECT DATE '2026-02-05' AS as_of) FROM {customer_priority})
UNION ALL FROM (WITH settings AS (SELECT DATE '2026-03-05' AS as_of) FROM {customer_priority})
UNION ALL FROM (WITH settings AS (SELECT DATE '2026-04-05' AS as_of) FROM {customer_priority})
UNION ALL FROM (WITH settings AS (SELECT DATE '2026-05-05' AS as_of) FROM {customer_priority})
UNION ALL FROM {customer_priority}
