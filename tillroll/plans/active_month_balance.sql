-- Balance per customer and active month.
WITH running AS (
    SELECT
        customer_id,
        txn_date,
        COALESCE(SUM(CASE WHEN txn_type IN ('deposit') THEN txn_amount END) OVER w, 0) AS cumulative_deposit,
        COALESCE(SUM(CASE WHEN txn_type IN ('purchase', 'withdrawal') THEN txn_amount END) OVER w, 0) AS cumulative_expense
    FROM customer_transactions
    WINDOW w AS (PARTITION BY customer_id ORDER BY txn_date ASC NULLS LAST
                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
monthly AS (
    SELECT
        customer_id,
        CAST(date_trunc('month', txn_date) AS DATE) AS month_start,
        MAX(cumulative_deposit) AS total_deposit,
        MAX(cumulative_expense) AS total_expense
    FROM running
    GROUP BY 1, 2
)
SELECT customer_id, month_start, CAST(total_deposit - total_expense AS BIGINT) AS closing_balance
FROM monthly
