-- Purchases attributable to a customer, day and product, every occurrence kept.
SELECT customer_id, order_date, product_id, ingested_at
FROM purchases
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND product_id IS NOT NULL
