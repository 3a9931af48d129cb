-- Total of menu prices over each customer's purchases.
WITH paired AS (
    SELECT p.customer_id, p.order_date, p.product_id, m.product_name, m.price
    FROM purchases AS p
    JOIN menu AS m ON p.product_id = m.product_id
)
SELECT customer_id, CAST(SUM(price) AS BIGINT) AS amount_spent
FROM paired
GROUP BY customer_id
