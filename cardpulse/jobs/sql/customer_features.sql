WITH recent AS (
    SELECT customer_id, as_of AS feature_date,
        sum(if(merchant_category = 'FURNITURE_STORES' AND days <= 90, amount, 0)) AS furniture,
        sum(if(merchant_category = 'APPLIANCES' AND days <= 90, amount, 0)) AS appliances,
        count(*) FILTER (merchant_category = 'REAL_ESTATE_PORTALS' AND days <= 90) AS portals,
        max(if(merchant_category = 'HOME_INSURANCE' AND days <= 90, 1, 0)) AS insurance,
        sum(if(merchant_category = 'MOVING_COMPANIES' AND days <= 90, amount, 0)) AS moving,
        sum(if(merchant_category = 'JEWELRY_STORES' AND days <= 90, amount, 0)) AS jewelry,
        sum(if(merchant_category = 'WEDDING_VENUES' AND days <= 90, amount, 0)) AS wedding,
        max(if(merchant_category = 'MATERNITY_HOSPITAL' AND days <= 90, 1, 0)) AS hospital,
        sum(if(merchant_category = 'BABY_PRODUCTS' AND days <= 30, amount, 0)) AS baby,
        max(if(merchant_category = 'UNIVERSITY_FEES' AND days <= 90, 1, 0)) AS university,
        sum(if(merchant_category = 'TEST_PREP' AND days <= 90, amount, 0)) AS test_prep
    FROM aged_transactions
    GROUP BY ALL
)
SELECT customer_id, feature_date,
    furniture::DECIMAL(22, 2) AS furniture_spend_90d, appliances::DECIMAL(22, 2) AS appliance_spend_90d,
    portals AS real_estate_visits_90d, insurance AS insurance_payment_flag,
    moving::DECIMAL(22, 2) AS moving_spend_90d, new_city_utility_flag,
    jewelry::DECIMAL(22, 2) AS jewelry_spend_90d, wedding::DECIMAL(22, 2) AS wedding_spend_90d,
    hospital AS hospital_payment_flag, baby::DECIMAL(22, 2) AS baby_product_spend_30d, pharmacy_spend_spike,
    university AS university_fee_flag, test_prep::DECIMAL(22, 2) AS test_prep_spend_90d,
    spend_growth_3m, spend_cohort, distinct_cities_90d
FROM recent
JOIN spend_shift_features USING (customer_id)
JOIN spend_cohorts USING (customer_id)
