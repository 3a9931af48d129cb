-- One row per distinct ledger row.
SELECT DISTINCT txn_id, customer_id, txn_date, txn_type, txn_amount, loaded_at, memo
FROM customer_transactions
