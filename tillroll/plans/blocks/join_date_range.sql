-- Purchases before the join date of each member row.
SELECT p.customer_id, p.order_date, p.product_id, l.join_date
FROM purchases AS p
JOIN loyalty_members AS l ON p.customer_id = l.customer_id AND p.order_date < l.join_date
