-- The signals of each life event, in order, with their weights and limits.
SELECT * FROM (VALUES
    ('home_purchase', 1, 'furniture_spend_90d', 30, 'saturating', 50000),
    ('home_purchase', 2, 'appliance_spend_90d', 25, 'saturating', 30000),
    ('home_purchase', 3, 'real_estate_visits_90d', 20, 'stepped', 2),
    ('home_purchase', 4, 'insurance_payment_flag', 15, 'above', 0),
    ('home_purchase', 5, 'spend_growth_3m', 10, 'above', 0.3),
    ('relocation', 1, 'moving_spend_90d', 35, 'saturating', 20000),
    ('relocation', 2, 'new_city_utility_flag', 25, 'above', 0),
    ('relocation', 3, 'distinct_cities_90d', 30, 'stepped', 3),
    ('relocation', 4, 'spend_growth_3m', 10, 'above', 0.3),
    ('marriage', 1, 'jewelry_spend_90d', 30, 'saturating', 40000),
    ('marriage', 2, 'wedding_spend_90d', 60, 'saturating', 80000),
    ('marriage', 3, 'spend_growth_3m', 10, 'above', 0.3),
    ('new_child', 1, 'hospital_payment_flag', 35, 'above', 0),
    ('new_child', 2, 'baby_product_spend_30d', 25, 'saturating', 15000),
    ('new_child', 3, 'pharmacy_spend_spike', 30, 'above', 0),
    ('new_child', 4, 'spend_growth_3m', 10, 'above', 0.3),
    ('higher_education', 1, 'university_fee_flag', 65, 'above', 0),
    ('higher_education', 2, 'test_prep_spend_90d', 25, 'saturating', 10000),
    ('higher_education', 3, 'spend_growth_3m', 10, 'above', 0.3)
) AS listed(life_event, term, signal, weight, kind, bound)
