-- Every term of every customer's event scores, in order, with its strength from 0 to 1.
SELECT customer_id, life_event, term, signal, feature_value, weight,
    CASE kind
        WHEN 'saturating' THEN least(feature_value / bound, 1)
        WHEN 'stepped' THEN CASE WHEN feature_value >= bound THEN 1 WHEN feature_value = bound - 1 THEN 0.5 ELSE 0 END
        ELSE (feature_value > bound)::INT
    END AS strength
FROM (
    UNPIVOT (
        SELECT customer_id, COLUMNS(* EXCLUDE (customer_id, feature_date, spend_cohort))::VARCHAR::DOUBLE
        FROM customer_features
    ) ON COLUMNS(* EXCLUDE customer_id) INTO NAME signal VALUE feature_value
)
JOIN event_signals USING (signal)
