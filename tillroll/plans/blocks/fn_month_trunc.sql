-- Month of each ledger row.
SELECT txn_id, loaded_at, txn_date, CAST(date_trunc('month', txn_date) AS DATE) AS month_start
FROM customer_transactions
