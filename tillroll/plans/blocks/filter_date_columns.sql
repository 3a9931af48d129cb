-- Members' purchases on or after their join date.
SELECT p.customer_id, p.order_date, p.product_id, l.join_date
FROM purchases AS p
JOIN loyalty_members AS l ON p.customer_id = l.customer_id
WHERE p.order_date >= l.join_date
