-- Active customers, deposits, expenses and rows per month.
SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month_start,
       COUNT(DISTINCT customer_id) AS active_customers,
       CAST(COALESCE(SUM(CASE WHEN txn_type IN ('deposit') THEN txn_amount END), 0) AS BIGINT) AS deposits,
       CAST(COALESCE(SUM(CASE WHEN txn_type IN ('purchase', 'withdrawal') THEN txn_amount END), 0) AS BIGINT) AS expenses,
       COUNT(*) AS txn_rows
FROM customer_transactions
WHERE txn_date IS NOT NULL
GROUP BY 1
