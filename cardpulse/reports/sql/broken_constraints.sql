-- For every cleaned row and every rule that applies to it, whether the row breaks the rule.
WITH checks AS (
    SELECT 'customers' AS table_name, seq_no,
        COLUMNS(* EXCLUDE (seq_no, life_stage)) IS NULL AS 'not_null \0',
        lower(income_band) NOT IN ('low', 'medium', 'high', 'premium') IS TRUE AS "enum income_band"
    FROM clean_customers
    UNION ALL BY NAME
    SELECT 'merchants' AS table_name, seq_no,
        COLUMNS(* EXCLUDE (seq_no, city)) IS NULL AS 'not_null \0',
        category_id NOT IN (SELECT category_id FROM merchant_categories) IS TRUE AS "foreign_key category_id"
    FROM clean_merchants
    UNION ALL BY NAME
    SELECT 'transactions' AS table_name, seq_no,
        COLUMNS(* EXCLUDE (seq_no, txn_city)) IS NULL AS 'not_null \0',
        row_number() OVER (PARTITION BY txn_id ORDER BY seq_no) > 1 AS "unique txn_id",
        lower(channel) NOT IN ('online', 'in_store', 'contactless', 'international') IS TRUE AS "enum channel",
        lower(status) NOT IN ('completed', 'pending', 'reversed') IS TRUE AS "enum status",
        customer_id NOT IN (SELECT customer_id FROM clean_customers) IS TRUE AS "foreign_key customer_id",
        merchant_id NOT IN (SELECT merchant_id FROM clean_merchants) IS TRUE AS "foreign_key merchant_id"
    FROM clean_transactions
    UNION ALL BY NAME
    SELECT 'offer_views' AS table_name, seq_no,
        COLUMNS(* EXCLUDE (seq_no, placement_id)) IS NULL AS 'not_null \0',
        lower(channel) NOT IN ('email', 'app', 'web', 'sms') IS TRUE AS "enum channel",
        customer_id NOT IN (SELECT customer_id FROM clean_customers) IS TRUE AS "foreign_key customer_id"
    FROM clean_offer_views
    UNION ALL BY NAME
    SELECT 'email_opens' AS table_name, seq_no,
        COLUMNS(* EXCLUDE (seq_no, device_type)) IS NULL AS 'not_null \0',
        lower(device_type) NOT IN ('mobile', 'desktop', 'tablet') IS TRUE AS "enum device_type",
        customer_id NOT IN (SELECT customer_id FROM clean_customers) IS TRUE AS "foreign_key customer_id"
    FROM clean_email_opens
    UNION ALL BY NAME
    SELECT 'campaign_clicks' AS table_name, seq_no,
        COLUMNS(* EXCLUDE seq_no) IS NULL AS 'not_null \0',
        lower(channel) NOT IN ('email', 'app', 'web', 'sms') IS TRUE AS "enum channel",
        customer_id NOT IN (SELECT customer_id FROM clean_customers) IS TRUE AS "foreign_key customer_id"
    FROM clean_campaign_clicks
    UNION ALL BY NAME
    SELECT 'reward_redemptions' AS table_name, seq_no,
        COLUMNS(* EXCLUDE seq_no) IS NULL AS 'not_null \0',
        customer_id NOT IN (SELECT customer_id FROM clean_customers) IS TRUE AS "foreign_key customer_id"
    FROM clean_reward_redemptions
)
SELECT table_name, seq_no, split_part(name, ' ', 2) AS column_name, split_part(name, ' ', 1) AS rule, is_broken
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE (table_name, seq_no)) INTO NAME name VALUE is_broken)
