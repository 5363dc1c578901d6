-- The weight of each RFM segment in the priority index.
SELECT rfm_segment, weight::DOUBLE AS weight FROM (VALUES
    ('Champions', 1.5), ('Cannot Lose', 1.4), ('Loyal', 1.35), ('Potential Loyalist', 1.2), ('At Risk', 1.1),
    ('Promising', 1.05), ('New Customer', 1), ('Hibernating', 0.85), ('Lost', 0.7)
) AS listed(rfm_segment, weight)
