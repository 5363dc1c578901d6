SELECT customer_id, spend_cohort, home_score, relocation_score, marriage_score, child_score, edu_score,
    top_event, conflict_flag, arbitration_reason
FROM customer_scores
JOIN customer_features USING (customer_id)
