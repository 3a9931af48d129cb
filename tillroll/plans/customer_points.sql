-- Points per customer.
WITH paired AS (
    SELECT p.customer_id, p.order_date, p.product_id, m.product_name, m.price
    FROM purchases AS p
    JOIN menu AS m ON p.product_id = m.product_id
),
item_points AS (
    SELECT customer_id, product_name,
           SUM(price) * CASE WHEN product_name IN ('sushi') THEN 20 ELSE 10 END AS points
    FROM paired
    GROUP BY customer_id, product_name
)
SELECT customer_id, CAST(SUM(points) AS BIGINT) AS total_points
FROM item_points
GROUP BY customer_id
