-- The latest version of each transaction id.
SELECT txn_id, customer_id, txn_date, txn_type, txn_amount, loaded_at, memo
FROM customer_transactions
QUALIFY ROW_NUMBER() OVER (PARTITION BY txn_id ORDER BY loaded_at DESC) = 1
