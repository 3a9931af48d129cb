-- Every payment is compared with the account's single payments of the 90 days before.
WITH latest AS (
    SELECT txn_id, MAX_BY(customer_transactions, loaded_at) AS t FROM customer_transactions GROUP BY txn_id
),
payments AS (
    SELECT txn_id, t.customer_id, t.txn_date, t.txn_amount FROM latest
    WHERE t.txn_type IN ('purchase', 'withdrawal') AND t.txn_date IS NOT NULL AND t.txn_amount > 0
)
SELECT p.txn_id, p.customer_id, p.txn_date, p.txn_amount, COUNT(*) AS history_payments,
       CAST(SUM(h.txn_amount) AS DOUBLE) / COUNT(*) AS usual_amount
FROM payments AS p JOIN payments AS h ON h.customer_id = p.customer_id AND h.txn_date BETWEEN p.txn_date - 90 AND p.txn_date - 1
GROUP BY p.txn_id, p.customer_id, p.txn_date, p.txn_amount
HAVING COUNT(*) >= 10 AND p.txn_amount * COUNT(*) > 10 * SUM(h.txn_amount)
