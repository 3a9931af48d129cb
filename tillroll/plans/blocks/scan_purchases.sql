-- All rows and columns of purchases.
SELECT customer_id, order_date, product_id, ingested_at FROM purchases
