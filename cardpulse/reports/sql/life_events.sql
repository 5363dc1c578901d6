-- The five life events with their thresholds, business priorities, offers and campaign figures.
SELECT * FROM (VALUES
    (1, 'home_purchase', 70, 1, 'home', 45000, 0.70, 'Elite tier Card & Home Loan Referral'),
    (2, 'relocation', 65, 4, 'travel', 35000, 0.72, 'Explorer Travel Card & Lounge Access Package'),
    (3, 'marriage', 60, 3, 'lifestyle', 35000, 0.65, 'Premium Rewards Card & Luxury Partners Pack'),
    (4, 'new_child', 60, 2, 'rewards', 25000, 0.75, 'Cashback Essentials Card & Family Benefits Plan'),
    (5, 'higher_education', 55, 5, 'education', 20000, 0.68, 'Student Cashback Card & Education Loan Referral')
) AS listed(place, life_event, threshold, priority, offer_category, increment, target, product)
