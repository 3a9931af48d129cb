-- Renamed columns of purchases.
SELECT p.customer_id AS shopper, p.order_date AS day, p.product_id AS item
FROM purchases AS p
