-- Transaction ids on several rows.
SELECT txn_id, COUNT(*) AS row_count, COUNT(DISTINCT loaded_at) AS versions,
       COUNT(DISTINCT txn_amount) + MAX(CASE WHEN txn_amount IS NULL THEN 1 ELSE 0 END) >= 2 AS amount_changed
FROM customer_transactions
GROUP BY txn_id
HAVING COUNT(*) >= 2
