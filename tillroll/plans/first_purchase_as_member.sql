-- Purchases on each member's first day on or after joining.
WITH member_paired AS (
    SELECT p.customer_id, p.order_date, p.product_id, m.product_name, m.price, l.join_date
    FROM purchases AS p
    JOIN loyalty_members AS l ON p.customer_id = l.customer_id
    JOIN menu AS m ON p.product_id = m.product_id
),
ranked AS (
    SELECT customer_id, order_date, product_name,
           RANK() OVER (PARTITION BY customer_id ORDER BY order_date) AS r
    FROM member_paired
    WHERE order_date >= join_date
)
SELECT customer_id, order_date, product_name
FROM ranked
WHERE r = 1
