-- Ledger rows of type exactly 'deposit'.
SELECT txn_id, customer_id, txn_date, txn_type, txn_amount, loaded_at, memo
FROM customer_transactions
WHERE txn_type = 'deposit'
