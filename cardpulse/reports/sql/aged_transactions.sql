-- Eligible transactions with their age in days on the score date.
SELECT *, as_of - txn_date AS days
FROM eligible_transactions, settings
