-- Each month end is worked out anew from the versions known when it closed and those known today.
WITH spine AS (
    SELECT customer_id, CAST(UNNEST(generate_series(
               date_trunc('month', MIN(txn_date)), date_trunc('month', MAX(txn_date)), INTERVAL 1 MONTH)) AS DATE) AS month_start
    FROM customer_transactions WHERE txn_date IS NOT NULL GROUP BY customer_id
),
versions AS (
    SELECT DISTINCT txn_id, customer_id, txn_date, loaded_at,
           COALESCE(CASE WHEN txn_type = 'deposit' THEN txn_amount WHEN txn_type IN ('purchase', 'withdrawal') THEN -txn_amount END, 0) AS amount
    FROM customer_transactions
),
loads AS (
    SELECT *, LEAD(loaded_at) OVER w AS next_load, FIRST_VALUE(loaded_at) OVER w AS first_load
    FROM versions WINDOW w AS (PARTITION BY txn_id ORDER BY loaded_at)
),
closes AS (
    SELECT *, CAST(month_start + INTERVAL 1 MONTH + INTERVAL 3 DAY AS TIMESTAMPTZ) AS closed FROM spine
),
sums AS (
    SELECT c.customer_id, c.month_start,
           COALESCE(SUM(amount) FILTER (loaded_at < closed AND (next_load IS NULL OR next_load >= closed)), 0) AS reported,
           COALESCE(SUM(amount) FILTER (next_load IS NULL), 0) AS now,
           COALESCE(SUM(amount) FILTER (next_load IS NULL AND first_load >= closed), 0) AS late
    FROM closes AS c LEFT JOIN loads AS l ON l.customer_id = c.customer_id AND l.txn_date < c.month_start + INTERVAL 1 MONTH
    GROUP BY 1, 2
)
SELECT customer_id, month_start, CAST(reported AS BIGINT) AS reported_balance, CAST(late AS BIGINT) AS late_amount,
       CAST(now - reported - late AS BIGINT) AS corrected_amount, CAST(now AS BIGINT) AS current_balance
FROM sums WHERE reported <> now
