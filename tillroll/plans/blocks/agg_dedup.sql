-- Distinct customer, day and item name of priced purchases.
SELECT p.customer_id, p.order_date, m.product_name
FROM purchases AS p
JOIN menu AS m ON p.product_id = m.product_id
GROUP BY p.customer_id, p.order_date, m.product_name
