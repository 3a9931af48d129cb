-- UTC load day of each ledger row.
SELECT txn_id, loaded_at, DATE '1970-01-01' + CAST(FLOOR(epoch(loaded_at) / 86400) AS INTEGER) AS loaded_on
FROM customer_transactions
