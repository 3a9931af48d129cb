-- Positive deposits, three-valued.
SELECT txn_id, loaded_at, (txn_type = 'deposit' AND txn_amount > 0) AS positive_deposit
FROM customer_transactions
