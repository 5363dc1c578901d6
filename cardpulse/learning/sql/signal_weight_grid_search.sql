WITH RECURSIVE weightings (weights) AS (
    SELECT []::INT[]
    UNION ALL
    SELECT list_append(weights, unnest(range(5, 101 - coalesce(list_sum(weights), 0)::INT, 5))::INT)
    FROM weightings
    WHERE len(weights) < 5
), in_use AS (
    SELECT life_event, list(weight ORDER BY term) AS current_weights FROM event_signals GROUP BY life_event
), tried AS (
    SELECT life_event, current_weights, weights,
        2 * count(*) FILTER (is_flagged AND converted = 1)
            / greatest(count(*) FILTER (is_flagged) + count(*) FILTER (converted = 1), 1) AS f1
    FROM (
        SELECT *, list_dot_product(weights::DOUBLE[], strengths) >= threshold - 1e-9 AS is_flagged
        FROM in_use
        JOIN life_events USING (life_event)
        JOIN weightings ON len(weights) = len(current_weights) AND list_sum(weights) = 100
        LEFT JOIN scored_offers USING (life_event)
    )
    GROUP BY ALL
), best AS (
    SELECT *, max(f1) FILTER (weights = current_weights) OVER (PARTITION BY life_event) AS current_f1
    FROM tried
    QUALIFY row_number() OVER (
        PARTITION BY life_event
        ORDER BY f1 DESC, list_sum(list_transform(weights, lambda w, i: abs(w - current_weights[i]))), weights
    ) = 1
)
SELECT life_event, signal, weight AS current_weight, weights[term] AS best_weight, current_f1, f1 AS best_f1
FROM best
JOIN event_signals USING (life_event)
