-- Purchases paired with the menu.
SELECT p.customer_id, p.order_date, p.product_id, m.product_name, m.price
FROM purchases AS p
JOIN menu AS m ON p.product_id = m.product_id
