-- The leads, the latest closed campaign and five dashboard tables, each row reduced to a label and a figure.
SELECT 'target_leads' AS output_name, customer_id, top_event AS label, lead_rank::DOUBLE AS figure FROM target_leads
UNION ALL SELECT 'offer_conversions', customer_id, top_event, converted FROM campaign_feedback_run
UNION ALL SELECT 'customer_evidence', customer_id, spend_cohort, conflict_flag FROM customer_evidence
UNION ALL SELECT 'top_priority_customers', customer_id, segment, priority_index FROM top_priority_customers
UNION ALL SELECT 'velocity_calendar', customer_id, velocity_label, current_spend FROM velocity_calendar
UNION ALL SELECT 'rfm_segment_profile', NULL, segment, customer_count FROM rfm_segment_profile
UNION ALL SELECT 'executive_kpis', NULL, 'all', realized_spend FROM executive_kpis
