-- Units and revenue per day and item name.
WITH paired AS (
    SELECT p.customer_id, p.order_date, p.product_id, m.product_name, m.price
    FROM purchases AS p
    JOIN menu AS m ON p.product_id = m.product_id
)
SELECT order_date, product_name, COUNT(*) AS units, CAST(SUM(price) AS BIGINT) AS revenue
FROM paired
GROUP BY order_date, product_name
