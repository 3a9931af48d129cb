-- Balance at the end of each customer's last active month.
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
),
net AS (
    SELECT
        customer_id,
        CAST(date_trunc('month', txn_date) AS DATE) AS month_start,
        SUM(CASE WHEN txn_type IN ('deposit') THEN txn_amount
                 WHEN txn_type IN ('purchase', 'withdrawal') THEN -txn_amount END) AS net
    FROM customer_transactions
    WHERE txn_date IS NOT NULL
    GROUP BY 1, 2
),
filled AS (
    SELECT
        s.customer_id,
        s.month_start,
        SUM(COALESCE(n.net, 0)) OVER (PARTITION BY s.customer_id ORDER BY s.month_start
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS closing_balance
    FROM spine AS s
    LEFT JOIN net AS n ON s.customer_id = n.customer_id AND s.month_start = n.month_start
)
SELECT customer_id, month_start, CAST(closing_balance AS BIGINT) AS closing_balance
FROM filled
QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY month_start DESC) = 1
