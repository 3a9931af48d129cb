-- First and last active month per customer.
WITH span AS (
    SELECT
        customer_id,
        CAST(date_trunc('month', MAX(txn_date)) AS DATE) AS max_month,
        CAST(date_trunc('month', MIN(txn_date)) AS DATE) AS min_month
    FROM customer_transactions
    GROUP BY customer_id
)
SELECT customer_id, max_month, min_month
FROM span
