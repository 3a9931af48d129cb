-- Purchases flagged by membership, member purchases ranked by day per customer.
WITH current_members AS (
    SELECT customer_id, join_date
    FROM loyalty_members
    QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
),
flagged AS (
    SELECT p.customer_id, p.order_date, m.product_name, m.price,
           CASE WHEN c.join_date IS NOT NULL AND p.order_date >= c.join_date THEN 'Y' ELSE 'N' END AS member
    FROM purchases AS p
    JOIN menu AS m ON p.product_id = m.product_id
    LEFT JOIN current_members AS c ON p.customer_id = c.customer_id
)
SELECT customer_id, order_date, product_name, price, member,
       CASE WHEN member = 'Y'
            THEN CAST(RANK() OVER (PARTITION BY customer_id, member ORDER BY order_date) AS INTEGER)
       END AS ranking
FROM flagged
