-- One row per account and calendar day of its active months.
WITH days AS (
    SELECT customer_id, CAST(UNNEST(generate_series(
               date_trunc('month', MIN(txn_date)), date_trunc('month', MAX(txn_date)) + INTERVAL 1 MONTH - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day
    FROM customer_transactions WHERE txn_date IS NOT NULL GROUP BY customer_id
),
net AS (
    SELECT customer_id, txn_date AS day,
           SUM(CASE WHEN txn_type = 'deposit' THEN txn_amount WHEN txn_type IN ('purchase', 'withdrawal') THEN -txn_amount END) AS net
    FROM customer_transactions GROUP BY 1, 2
),
daily AS (
    SELECT customer_id, day, SUM(COALESCE(net, 0)) OVER (PARTITION BY customer_id ORDER BY day) AS balance
    FROM days LEFT JOIN net USING (customer_id, day)
)
SELECT customer_id, CAST(date_trunc('month', day) AS DATE) AS month_start,
       CAST(SUM(balance) AS DOUBLE) / COUNT(*) AS average_balance,
       CAST(MIN(balance) AS BIGINT) AS lowest_balance,
       CAST(COUNT(*) FILTER (balance < 0) AS INTEGER) AS days_overdrawn
FROM daily GROUP BY 1, 2
