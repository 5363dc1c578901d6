WITH counts (table_name, row_count) AS (
    SELECT 'executive_kpis', count(*) FROM executive_kpis
    UNION ALL SELECT 'conversion_stats', count(*) FROM conversion_stats
    UNION ALL SELECT 'customer_evidence', count(*) FROM customer_evidence
    UNION ALL SELECT 'product_distribution', count(*) FROM product_distribution
    UNION ALL SELECT 'target_leads', count(*) FROM target_leads
    UNION ALL SELECT 'rfm_segment_profile', count(*) FROM rfm_segment_profile
    UNION ALL SELECT 'segment_event_summary', count(*) FROM segment_event_summary
    UNION ALL SELECT 'top_priority_customers', count(*) FROM top_priority_customers
    UNION ALL SELECT 'velocity_calendar', count(*) FROM velocity_calendar
)
SELECT table_name, as_of AS score_date, row_count FROM counts, settings
