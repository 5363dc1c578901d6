-- The strength of each signal behind every scored offer, from the purchases up to the offer's own date.
WITH features AS (
    SELECT conversion_id, top_event AS life_event, (converted = 1)::INT AS converted,
        sum(if(merchant_category = 'FURNITURE_STORES' AND days <= 90, amount, 0)) AS furniture_spend_90d,
        sum(if(merchant_category = 'APPLIANCES' AND days <= 90, amount, 0)) AS appliance_spend_90d,
        count(*) FILTER (merchant_category = 'REAL_ESTATE_PORTALS' AND days <= 90) AS real_estate_visits_90d,
        count(*) FILTER (merchant_category = 'HOME_INSURANCE' AND days <= 90) AS insurance_payment_flag,
        sum(if(merchant_category = 'MOVING_COMPANIES' AND days <= 90, amount, 0)) AS moving_spend_90d,
        count(*) FILTER (merchant_category = 'NEW_CITY_UTILITIES' AND days <= 90 AND place <> home)
            AS new_city_utility_flag,
        count(DISTINCT place) FILTER (days <= 90) AS distinct_cities_90d,
        sum(if(merchant_category = 'JEWELRY_STORES' AND days <= 90, amount, 0)) AS jewelry_spend_90d,
        sum(if(merchant_category = 'WEDDING_VENUES' AND days <= 90, amount, 0)) AS wedding_spend_90d,
        count(*) FILTER (merchant_category = 'MATERNITY_HOSPITAL' AND days <= 90) AS hospital_payment_flag,
        sum(if(merchant_category = 'BABY_PRODUCTS' AND days <= 30, amount, 0)) AS baby_product_spend_30d,
        sum(if(merchant_category = 'PHARMACY' AND days <= 120, if(days <= 30, 3, -2) * amount, 0))
            AS pharmacy_spend_spike,
        count(*) FILTER (merchant_category = 'UNIVERSITY_FEES' AND days <= 90) AS university_fee_flag,
        sum(if(merchant_category = 'TEST_PREP' AND days <= 90, amount, 0)) AS test_prep_spend_90d,
        -- Growth rounds to more than 0.3000 from 0.30005 on.
        if(2 * sum(if(days <= 30, amount, 0)) >= 1.30005 * nullif(sum(if(days BETWEEN 31 AND 90, amount, 0)), 0), 1, 0)
            AS spend_growth_3m
    FROM (
        SELECT *, score_date - txn_date AS days,
            strip_accents(lower(rtrim(txn_city, ' '))) AS place, strip_accents(lower(rtrim(city, ' '))) AS home
        FROM offer_conversions
        JOIN eligible_transactions USING (customer_id)
        JOIN clean_customers USING (customer_id)
        WHERE group_type = 'treatment' AND opted_out = 0 AND txn_date <= score_date
    )
    GROUP BY ALL
)
SELECT conversion_id, life_event, converted, term, weight,
    CASE kind
        WHEN 'saturating' THEN least(feature_value::DOUBLE / bound, 1)
        WHEN 'stepped' THEN CASE WHEN feature_value >= bound THEN 1 WHEN feature_value = bound - 1 THEN 0.5 ELSE 0 END
        ELSE (feature_value > bound)::INT
    END AS strength
FROM (
    UNPIVOT features ON COLUMNS(* EXCLUDE (conversion_id, life_event, converted)) INTO NAME signal VALUE feature_value
)
JOIN event_signals USING (life_event, signal)
