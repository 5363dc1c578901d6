WITH totals (report, row_count, total) AS (
    SELECT 'rfm_segment_profile', count(*), sum(avg_monetary) FROM rfm_segment_profile
    UNION ALL SELECT 'customer_score_profile', count(*), sum(rfm_combined) FROM customer_score_profile
    UNION ALL SELECT 'segment_event_summary', count(*), sum(avg_priority_index) FROM segment_event_summary
    UNION ALL SELECT 'segment_event_matrix', count(*), sum(customer_count) FROM segment_event_matrix
    UNION ALL SELECT 'label_distributions', count(*), sum(customer_count) FROM label_distributions
    UNION ALL SELECT 'product_distribution', count(*), sum(customer_count) FROM product_distribution
    UNION ALL SELECT 'top_priority_customers', count(*), sum(opportunity_score) FROM top_priority_customers
    UNION ALL SELECT 'target_leads', count(*), sum(opportunity_score) FROM target_leads
    UNION ALL SELECT 'customer_evidence', count(*), sum(conflict_flag) FROM customer_evidence
    UNION ALL SELECT 'conversion_stats', count(*), sum(conversions) FROM conversion_stats
    UNION ALL SELECT 'event_precision', count(*), sum(conversions) FROM event_precision
    UNION ALL SELECT 'ab_uplift', count(*), sum(projected_spend) FROM ab_uplift
    UNION ALL SELECT 'executive_kpis', count(*), sum(projected_spend) FROM executive_kpis
)
SELECT report, row_count, coalesce(total, 0)::DOUBLE AS control_total FROM totals
