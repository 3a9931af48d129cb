-- Activity span plus its length in months.
WITH span AS (
    SELECT customer_id,
           CAST(date_trunc('month', MAX(txn_date)) AS DATE) AS max_month,
           CAST(date_trunc('month', MIN(txn_date)) AS DATE) AS min_month
    FROM customer_transactions
    GROUP BY customer_id
)
SELECT *, CAST(date_diff('month', min_month, max_month) + 1 AS INTEGER) AS span_months
FROM span
