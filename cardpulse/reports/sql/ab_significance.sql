WITH counts AS (
    SELECT top_event,
        count(*) FILTER (group_type = 'treatment') AS treatment_offers,
        count(*) FILTER (group_type = 'control') AS control_offers,
        coalesce(avg((converted = 1)::INT) FILTER (group_type = 'treatment'), 0) AS treatment_rate,
        coalesce(avg((converted = 1)::INT) FILTER (group_type = 'control'), 0) AS control_rate,
        avg((converted = 1)::INT) FILTER (group_type IN ('treatment', 'control')) AS p
    FROM offer_conversions
    WHERE top_event IS NOT NULL
    GROUP BY top_event
)
SELECT * EXCLUDE p,
    CASE WHEN treatment_offers > 0 AND control_offers > 0 AND p > 0 AND p < 1
        THEN (treatment_rate - control_rate) / sqrt(p * (1 - p) * (1 / treatment_offers + 1 / control_offers))
    END AS z_score,
    coalesce(abs(z_score) > 1.96, false) AS is_significant
FROM counts
