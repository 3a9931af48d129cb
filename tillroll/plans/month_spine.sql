-- Every month of each customer's own range.
WITH span AS (
    SELECT
        customer_id,
        CAST(date_trunc('month', MAX(txn_date)) AS DATE) AS max_month,
        CAST(date_trunc('month', MIN(txn_date)) AS DATE) AS min_month
    FROM customer_transactions
    GROUP BY customer_id
),
spine AS (
    SELECT customer_id, max_month, min_month,
           CAST(UNNEST(generate_series(CAST(min_month AS TIMESTAMP), CAST(max_month AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month_start
    FROM span
    WHERE min_month IS NOT NULL
)
SELECT customer_id, max_month, min_month, month_start
FROM spine
