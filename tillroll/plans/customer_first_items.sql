-- Items bought on each customer's earliest day (an undated row is earliest).
WITH paired AS (
    SELECT p.customer_id, p.order_date, p.product_id, m.product_name, m.price
    FROM purchases AS p
    JOIN menu AS m ON p.product_id = m.product_id
),
ranked AS (
    SELECT customer_id, product_name,
           RANK() OVER (PARTITION BY customer_id ORDER BY order_date ASC NULLS FIRST) AS r
    FROM paired
)
SELECT DISTINCT customer_id, product_name
FROM ranked
WHERE r = 1
