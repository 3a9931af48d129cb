-- Units per customer and item name of the priced purchases.
SELECT p.customer_id, m.product_name, COUNT(*) AS units
FROM purchases AS p
JOIN menu AS m ON p.product_id = m.product_id
GROUP BY p.customer_id, m.product_name
