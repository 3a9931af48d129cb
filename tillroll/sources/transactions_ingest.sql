-- Ledger rows with a date, type and amount, every occurrence kept.
SELECT txn_id, customer_id, txn_date, txn_type, txn_amount, loaded_at, memo
FROM customer_transactions
WHERE txn_date IS NOT NULL AND txn_type IS NOT NULL AND txn_amount IS NOT NULL
