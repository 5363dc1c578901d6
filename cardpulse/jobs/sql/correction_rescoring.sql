WITH changes AS (
    FROM accepted_changes
), earlier AS (
    WITH customers_raw AS (FROM loaded_customers), merchants_raw AS (FROM loaded_merchants),
        transactions_raw AS (FROM loaded_transactions),
        email_opens_raw AS (FROM loaded_opens), campaign_clicks_raw AS (FROM loaded_clicks)
    FROM {customer_priority}
)
SELECT customer_id, earlier.rfm_segment AS old_segment, later.rfm_segment AS new_segment,
    earlier.top_event AS old_event, later.top_event AS new_event,
    earlier.priority_index AS old_index, later.priority_index AS new_index,
    earlier.action_tier AS old_tier, later.action_tier AS new_tier
FROM earlier JOIN {corrected_priority} later USING (customer_id)
