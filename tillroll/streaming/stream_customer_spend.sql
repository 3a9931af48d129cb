-- Final state: each customer's total spend over the whole feed.
SELECT p.customer_id, CAST(SUM(m.price) AS BIGINT) AS amount_spent
FROM purchases AS p
JOIN menu AS m ON p.product_id = m.product_id
GROUP BY p.customer_id
