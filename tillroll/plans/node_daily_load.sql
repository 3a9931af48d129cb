WITH rows AS (SELECT row_number() OVER () AS id, customer_id, txn_date FROM customer_transactions WHERE txn_date IS NOT NULL),
served AS (
    SELECT r.*, region_id, node_id,
           row_number() OVER (PARTITION BY id ORDER BY start_date DESC, region_id, node_id) AS choice
    FROM rows AS r LEFT JOIN customer_nodes AS n
      ON n.customer_id = r.customer_id AND start_date <= txn_date AND (end_date IS NULL OR end_date >= txn_date)
)
SELECT txn_date, region_id, node_id, COUNT(*) AS txn_rows, COUNT(DISTINCT customer_id) AS accounts
FROM served WHERE choice = 1 GROUP BY 1, 2, 3
