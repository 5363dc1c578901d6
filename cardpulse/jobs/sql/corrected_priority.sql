-- A full scoring of the corrected transactions.
WITH unmergeable AS (
    -- Each transaction gets a copy of its merchant, so that cleaning takes no two of them for duplicates.
    SELECT * REPLACE (txn_id AS merchant_id, txn_id AS seq_no) FROM corrected_transactions
), their_merchants AS (
    SELECT m.* REPLACE (txn_id AS merchant_id) FROM loaded_merchants m JOIN corrected_transactions USING (merchant_id)
)
FROM (
    WITH customers_raw AS (FROM loaded_customers), merchants_raw AS (FROM their_merchants),
        transactions_raw AS (FROM unmergeable),
        email_opens_raw AS (FROM loaded_opens), campaign_clicks_raw AS (FROM loaded_clicks)
    FROM {customer_priority}
)
