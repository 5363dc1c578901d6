WITH history AS (
    FROM (WITH settings AS (SELECT DATE '2026-01-05' AS as_of) FROM {customer_rfm})
    UNION ALL FROM (WITH settings AS (SELECT DATE '2026-02-05' AS as_of) FROM {customer_rfm})
    UNION ALL FROM (WITH settings AS (SELECT DATE '2026-03-05' AS as_of) FROM {customer_rfm})
    UNION ALL FROM (WITH settings AS (SELECT DATE '2026-04-05' AS as_of) FROM {customer_rfm})
    UNION ALL FROM (WITH settings AS (SELECT DATE '2026-05-05' AS as_of) FROM {customer_rfm})
    UNION ALL FROM {customer_rfm}
), moves AS (
    SELECT later.score_date, coalesce(earlier.segment, 'Unscored') AS from_segment, later.segment AS to_segment,
        count(*) AS customer_count
    FROM history later
    LEFT JOIN history earlier
        ON earlier.customer_id = later.customer_id AND earlier.score_date = later.score_date - INTERVAL 1 MONTH
    WHERE later.score_date > DATE '2026-01-05'
    GROUP BY ALL
)
SELECT *, customer_count / sum(customer_count) OVER (PARTITION BY score_date, from_segment) AS share
FROM moves
