-- Deposits, expenses, net and rows per customer and day.
SELECT customer_id, txn_date,
       CAST(COALESCE(SUM(CASE WHEN txn_type IN ('deposit') THEN txn_amount END), 0) AS BIGINT) AS deposits,
       CAST(COALESCE(SUM(CASE WHEN txn_type IN ('purchase', 'withdrawal') THEN txn_amount END), 0) AS BIGINT) AS expenses,
       CAST(COALESCE(SUM(CASE WHEN txn_type IN ('deposit') THEN txn_amount END), 0)
            - COALESCE(SUM(CASE WHEN txn_type IN ('purchase', 'withdrawal') THEN txn_amount END), 0) AS BIGINT) AS net,
       COUNT(*) AS txn_count
FROM customer_transactions
WHERE txn_date IS NOT NULL
GROUP BY customer_id, txn_date
