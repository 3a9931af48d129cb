-- Every balance is summed anew from the versions valid at its load time.
WITH versions AS (
    SELECT DISTINCT customer_id, txn_id, loaded_at,
           CASE WHEN txn_date IS NULL THEN 0 WHEN txn_type = 'deposit' THEN COALESCE(txn_amount, 0)
                WHEN txn_type IN ('purchase', 'withdrawal') THEN -COALESCE(txn_amount, 0) ELSE 0 END AS amount
    FROM customer_transactions
),
loads AS (SELECT *, LEAD(loaded_at) OVER (PARTITION BY customer_id, txn_id ORDER BY loaded_at) AS next_load FROM versions),
balances AS (
    SELECT t.customer_id, t.loaded_at, SUM(amount) AS balance
    FROM (SELECT DISTINCT customer_id, loaded_at FROM versions) AS t
    JOIN loads AS l ON l.customer_id = t.customer_id AND l.loaded_at <= t.loaded_at AND (next_load IS NULL OR next_load > t.loaded_at)
    GROUP BY 1, 2
),
steps AS (SELECT *, LAG(balance, 1, 0) OVER (PARTITION BY customer_id ORDER BY loaded_at) AS previous FROM balances)
SELECT customer_id, loaded_at, CAST(balance AS BIGINT) AS balance FROM steps WHERE balance < 0 AND previous >= 0
