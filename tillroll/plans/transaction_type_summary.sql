-- Rows, customers and amount per transaction type as written.
SELECT txn_type, COUNT(*) AS txn_rows, COUNT(DISTINCT customer_id) AS customers,
       CAST(SUM(txn_amount) AS BIGINT) AS total_amount
FROM customer_transactions
GROUP BY txn_type
