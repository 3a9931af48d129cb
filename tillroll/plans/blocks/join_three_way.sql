-- Purchases with their member rows and menu rows.
SELECT p.customer_id, p.order_date, l.join_date, m.product_name, m.price
FROM purchases AS p
JOIN loyalty_members AS l ON p.customer_id = l.customer_id
JOIN menu AS m ON p.product_id = m.product_id
