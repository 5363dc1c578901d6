WITH weeks AS (
    SELECT top_event, greatest((conversion_window_days + 6) // 7, 1) AS week, count(*) AS conversions
    FROM offer_conversions
    WHERE converted = 1 AND conversion_window_days >= 0 AND top_event IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(conversions) OVER (PARTITION BY top_event ORDER BY week) / sum(conversions) OVER (PARTITION BY top_event)
    AS share_by_then
FROM weeks
