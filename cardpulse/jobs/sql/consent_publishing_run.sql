-- Duplicates belong to one customer, so leaving a customer out of the raw rows leaves them out of the clean ones.
WITH blocked AS (
    SELECT customer_id FROM opt_out_registry_merge WHERE is_blocked
), other_customers AS (
    FROM customers_raw ANTI JOIN blocked USING (customer_id)
), other_transactions AS (
    FROM transactions_raw ANTI JOIN blocked USING (customer_id)
), other_offers AS (
    FROM offer_conversions ANTI JOIN blocked USING (customer_id)
)
FROM (
    WITH customers_raw AS (FROM other_customers), transactions_raw AS (FROM other_transactions),
        offer_conversions AS (FROM other_offers)
    FROM {published_lines}
)
