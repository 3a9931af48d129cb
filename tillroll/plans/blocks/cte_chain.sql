-- Monthly net flow per customer with the customer's month span.
WITH monthly AS (
    SELECT customer_id, CAST(date_trunc('month', txn_date) AS DATE) AS month_start,
           CAST(SUM(CASE WHEN txn_type = 'deposit' THEN txn_amount
                         WHEN txn_type IN ('purchase', 'withdrawal') THEN -txn_amount END) AS BIGINT) AS net
    FROM customer_transactions
    WHERE txn_date IS NOT NULL
    GROUP BY 1, 2
),
span AS (
    SELECT customer_id, MIN(month_start) AS first_month, MAX(month_start) AS last_month
    FROM monthly
    GROUP BY customer_id
)
SELECT m.customer_id, m.month_start, m.net, s.first_month, s.last_month
FROM monthly AS m
JOIN span AS s ON m.customer_id = s.customer_id
