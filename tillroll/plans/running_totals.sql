-- Running deposits and expenses for every ledger row.
WITH running AS (
    SELECT
        customer_id,
        txn_date,
        COALESCE(SUM(CASE WHEN txn_type IN ('deposit') THEN txn_amount END) OVER w, 0) AS cumulative_deposit,
        COALESCE(SUM(CASE WHEN txn_type IN ('purchase', 'withdrawal') THEN txn_amount END) OVER w, 0) AS cumulative_expense
    FROM customer_transactions
    WINDOW w AS (PARTITION BY customer_id ORDER BY txn_date ASC NULLS LAST
                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT customer_id, txn_date,
       CAST(cumulative_deposit AS BIGINT) AS cumulative_deposit,
       CAST(cumulative_expense AS BIGINT) AS cumulative_expense
FROM running
