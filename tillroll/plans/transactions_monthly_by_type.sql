-- Rows and amount per customer, month and type as written.
SELECT customer_id, CAST(date_trunc('month', txn_date) AS DATE) AS month_start, txn_type,
       COUNT(*) AS txn_rows, CAST(SUM(txn_amount) AS BIGINT) AS amount
FROM customer_transactions
WHERE txn_date IS NOT NULL
GROUP BY 1, 2, 3
