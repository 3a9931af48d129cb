-- One-row quality summary of the ledger.
WITH distinct_rows AS (SELECT DISTINCT * FROM customer_transactions)
SELECT
    COUNT(*) AS total_rows,
    COUNT(*) FILTER (WHERE txn_date IS NULL) AS null_date,
    COUNT(*) FILTER (WHERE txn_type IS NULL) AS null_type,
    COUNT(*) FILTER (WHERE txn_amount IS NULL) AS null_amount,
    COUNT(*) FILTER (WHERE txn_type IS NOT NULL AND txn_type NOT IN ('deposit', 'purchase', 'withdrawal')) AS odd_type,
    COUNT(*) FILTER (WHERE txn_amount < 0) AS negative_amount,
    COUNT(*) - (SELECT COUNT(*) FROM distinct_rows) AS repeated_rows,
    (SELECT COUNT(*) FROM (SELECT txn_id FROM distinct_rows GROUP BY txn_id HAVING COUNT(*) >= 2)) AS reused_ids,
    COUNT(*) FILTER (WHERE txn_date IS NOT NULL
                       AND epoch_us(loaded_at) >= (CAST(txn_date - DATE '1970-01-01' AS BIGINT) + 7) * 86400000000) AS late_rows
FROM customer_transactions
