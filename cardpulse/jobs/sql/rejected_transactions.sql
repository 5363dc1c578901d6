SELECT seq_no, txn_id, customer_id, merchant_id, amount, txn_date, reason,
    if(reason = 'duplicate', first_seq_no, NULL) AS kept_seq_no
FROM screened_transactions
WHERE reason IS NOT NULL
