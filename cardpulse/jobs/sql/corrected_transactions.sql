-- The raw rows behind the loaded transactions, with the enclosing query's changes laid over them.
SELECT DISTINCT *, false AS is_corrected FROM loaded_transactions WHERE txn_id NOT IN (SELECT txn_id FROM changes)
UNION ALL BY NAME
SELECT *, true AS is_corrected FROM changes
