-- Points per customer and month.
WITH paired AS (
    SELECT p.customer_id, p.order_date, p.product_id, m.product_name, m.price
    FROM purchases AS p
    JOIN menu AS m ON p.product_id = m.product_id
)
SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month_start,
       CAST(SUM(price * CASE WHEN product_name IN ('sushi') THEN 20 ELSE 10 END) AS BIGINT) AS points
FROM paired
WHERE order_date IS NOT NULL
GROUP BY 1, 2
