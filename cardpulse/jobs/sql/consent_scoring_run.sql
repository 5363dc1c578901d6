WITH admitted AS (
    FROM loaded_customers
    WHERE opted_out = 0 AND customer_id NOT IN (SELECT customer_id FROM opt_out_registry_merge WHERE is_blocked)
), their_transactions AS (
    FROM loaded_transactions SEMI JOIN admitted USING (customer_id)
)
FROM (
    WITH customers_raw AS (FROM admitted), merchants_raw AS (FROM loaded_merchants),
        transactions_raw AS (FROM their_transactions),
        email_opens_raw AS (FROM loaded_opens), campaign_clicks_raw AS (FROM loaded_clicks)
    SELECT p.*, spend_cohort, group_type
    FROM {customer_priority} p
    LEFT JOIN {spend_cohorts} USING (customer_id)
    LEFT JOIN {ab_assignment} USING (customer_id)
)
