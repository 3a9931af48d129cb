-- Units per customer and item name, most bought first.
WITH paired AS (
    SELECT p.customer_id, p.order_date, p.product_id, m.product_name, m.price
    FROM purchases AS p
    JOIN menu AS m ON p.product_id = m.product_id
)
SELECT customer_id, product_name, COUNT(product_name) AS purchase_count
FROM paired
GROUP BY customer_id, product_name
ORDER BY purchase_count DESC
