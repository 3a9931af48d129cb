-- Customers per month with more than one deposit and at least one purchase or withdrawal.
WITH per_customer AS (
    SELECT customer_id, CAST(date_trunc('month', txn_date) AS DATE) AS month_start,
           COUNT(*) FILTER (WHERE txn_type IN ('deposit')) AS credits,
           COUNT(*) FILTER (WHERE txn_type IN ('purchase', 'withdrawal')) AS debits
    FROM customer_transactions
    WHERE txn_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT month_start, COUNT(*) FILTER (WHERE credits > 1 AND debits >= 1) AS engaged_customers
FROM per_customer
GROUP BY month_start
