-- Members' points through the cutoff, doubled in the first week of membership.
WITH member_paired AS (
    SELECT p.customer_id, p.order_date, p.product_id, m.product_name, m.price, l.join_date
    FROM purchases AS p
    JOIN loyalty_members AS l ON p.customer_id = l.customer_id
    JOIN menu AS m ON p.product_id = m.product_id
)
SELECT customer_id,
       CAST(SUM(price * CASE WHEN product_name IN ('sushi') OR (order_date - join_date) BETWEEN 0 AND 6
                             THEN 20 ELSE 10 END) AS BIGINT) AS total_points
FROM member_paired
WHERE order_date <= DATE '2021-01-31'
GROUP BY customer_id
