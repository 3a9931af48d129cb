-- Purchases before the cutoff date.
SELECT customer_id, order_date, product_id, ingested_at
FROM purchases
WHERE order_date < DATE '2021-01-31'
