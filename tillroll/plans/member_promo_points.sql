-- Members' promotion points before the cutoff, per member.
WITH member_paired AS (
    SELECT p.customer_id, p.order_date, p.product_id, m.product_name, m.price, l.join_date
    FROM purchases AS p
    JOIN loyalty_members AS l ON p.customer_id = l.customer_id
    JOIN menu AS m ON p.product_id = m.product_id
),
detail AS (
    SELECT
        customer_id, product_name, order_date, join_date,
        CASE
            WHEN product_name IN ('sushi') AND order_date < join_date THEN SUM(price) * 20
            WHEN product_name IN ('ramen', 'curry') AND order_date < join_date THEN SUM(price) * 10
            WHEN order_date >= join_date THEN SUM(price) * 20
        END AS points
    FROM member_paired
    WHERE order_date < DATE '2021-01-31'
    GROUP BY customer_id, product_name, order_date, join_date
)
SELECT customer_id, CAST(SUM(points) AS BIGINT) AS total_points
FROM detail
GROUP BY customer_id
