-- True month-end balance per region and month, by the allocation serving at month end.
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
),
serving AS (
    SELECT f.customer_id, f.month_start, n.region_id
    FROM filled AS f
    JOIN customer_nodes AS n
      ON n.customer_id = f.customer_id
     AND n.start_date <= last_day(f.month_start)
     AND (n.end_date IS NULL OR n.end_date >= last_day(f.month_start))
    QUALIFY ROW_NUMBER() OVER (PARTITION BY f.customer_id, f.month_start ORDER BY n.start_date DESC, n.region_id ASC) = 1
),
placed AS (
    SELECT f.month_start, s.region_id, f.closing_balance
    FROM filled AS f
    LEFT JOIN serving AS s ON f.customer_id = s.customer_id AND f.month_start = s.month_start
)
SELECT p.month_start, p.region_id, r.region_name, COUNT(*) AS customers,
       CAST(SUM(p.closing_balance) AS BIGINT) AS total_balance
FROM placed AS p
LEFT JOIN regions AS r ON p.region_id = r.region_id
GROUP BY p.month_start, p.region_id, r.region_name
