-- Each statement is worked out anew from the versions that were known when its month closed.
WITH spine AS (
    SELECT customer_id, CAST(UNNEST(generate_series(
               date_trunc('month', MIN(txn_date)), date_trunc('month', MAX(txn_date)), INTERVAL 1 MONTH)) AS DATE) AS month_start
    FROM customer_transactions WHERE txn_date IS NOT NULL GROUP BY customer_id
),
versions AS (
    SELECT DISTINCT txn_id, customer_id, txn_date, loaded_at,
           COALESCE(CASE WHEN txn_type = 'deposit' THEN txn_amount END, 0) AS deposit,
           COALESCE(CASE WHEN txn_type IN ('purchase', 'withdrawal') THEN txn_amount END, 0) AS expense
    FROM customer_transactions
),
loads AS (
    SELECT *, LEAD(loaded_at) OVER (PARTITION BY txn_id ORDER BY loaded_at) AS next_load FROM versions
),
closes AS (
    SELECT *, CAST(month_start + INTERVAL 1 MONTH + INTERVAL 3 DAY AS TIMESTAMPTZ) AS closed FROM spine
),
sums AS (
    SELECT c.customer_id, c.month_start,
           COALESCE(SUM(deposit - expense), 0) AS closing,
           COALESCE(SUM(deposit) FILTER (txn_date >= c.month_start), 0) AS deposits,
           COALESCE(SUM(expense) FILTER (txn_date >= c.month_start), 0) AS expenses
    FROM closes AS c LEFT JOIN loads AS l
      ON l.customer_id = c.customer_id AND l.txn_date < c.month_start + INTERVAL 1 MONTH
     AND loaded_at < closed AND (next_load IS NULL OR next_load >= closed)
    GROUP BY 1, 2
),
opened AS (
    SELECT *, COALESCE(LAG(closing) OVER (PARTITION BY customer_id ORDER BY month_start), 0) AS opening FROM sums
)
SELECT customer_id, month_start, CAST(opening AS BIGINT) AS opening_balance, CAST(deposits AS BIGINT) AS deposits,
       CAST(expenses AS BIGINT) AS expenses, CAST(closing - opening - deposits + expenses AS BIGINT) AS adjustments,
       CAST(closing AS BIGINT) AS closing_balance
FROM opened
