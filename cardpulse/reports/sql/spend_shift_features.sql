WITH totals AS (
    SELECT customer_id,
        max(if(merchant_category = 'NEW_CITY_UTILITIES' AND days <= 90
            AND strip_accents(lower(rtrim(txn_city, ' '))) <> strip_accents(lower(rtrim(city, ' '))), 1, 0)) AS moved,
        sum(if(merchant_category = 'PHARMACY' AND days <= 30, amount, 0)) AS pharmacy_now,
        sum(if(merchant_category = 'PHARMACY' AND days BETWEEN 31 AND 120, amount, 0)) AS pharmacy_before,
        (sum(if(days <= 30, amount, 0)) * 100)::HUGEINT AS cents_now,
        (sum(if(days BETWEEN 31 AND 90, amount, 0)) * 100)::HUGEINT AS cents_before,
        count(DISTINCT strip_accents(lower(rtrim(txn_city, ' ')))) FILTER (days <= 90) AS cities
    FROM aged_transactions
    JOIN clean_customers USING (customer_id)
    WHERE opted_out = 0
    GROUP BY customer_id
)
SELECT customer_id, moved AS new_city_utility_flag,
    (3 * pharmacy_now > 2 * pharmacy_before)::INT AS pharmacy_spend_spike,
    coalesce((sign(2 * cents_now - cents_before)
        * ((abs(2 * cents_now - cents_before) * 20000 + cents_before) // nullif(2 * cents_before, 0))
    )::DECIMAL(30, 0) * 0.0001, 0)::DECIMAL(24, 4) AS spend_growth_3m,
    greatest(cities, 1) AS distinct_cities_90d
FROM totals
