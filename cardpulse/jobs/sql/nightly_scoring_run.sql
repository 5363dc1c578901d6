FROM (
    WITH customers_raw AS (FROM loaded_customers), merchants_raw AS (FROM loaded_merchants),
        transactions_raw AS (FROM loaded_transactions),
        email_opens_raw AS (FROM loaded_opens), campaign_clicks_raw AS (FROM loaded_clicks)
    SELECT p.*, group_type FROM {customer_priority} p LEFT JOIN {ab_assignment} USING (customer_id)
)
