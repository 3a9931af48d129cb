-- Final state: on-time units per day and item name.
SELECT p.order_date, m.product_name, COUNT(*) AS units
FROM purchases AS p
JOIN menu AS m ON p.product_id = m.product_id
WHERE p.order_date IS NOT NULL
  AND epoch_us(p.ingested_at) < (CAST(p.order_date - DATE '1970-01-01' AS BIGINT) + 4) * 86400000000
GROUP BY p.order_date, m.product_name
