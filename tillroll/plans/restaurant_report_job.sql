-- Per-customer summary of the sales and loyalty analyses.
WITH paired AS (
    SELECT p.customer_id, p.order_date, p.product_id, m.product_name, m.price
    FROM purchases AS p
    JOIN menu AS m ON p.product_id = m.product_id
),
spend AS (
    SELECT customer_id, SUM(price) AS amount_spent FROM paired GROUP BY customer_id
),
visits AS (
    SELECT customer_id, COUNT(DISTINCT order_date) AS days_visited FROM purchases GROUP BY customer_id
),
item_points AS (
    SELECT customer_id, product_name,
           SUM(price) * CASE WHEN product_name IN ('sushi') THEN 20 ELSE 10 END AS points
    FROM paired
    GROUP BY customer_id, product_name
),
points AS (
    SELECT customer_id, SUM(points) AS total_points FROM item_points GROUP BY customer_id
),
member_paired AS (
    SELECT p.customer_id, p.order_date, m.product_name, m.price, l.join_date
    FROM purchases AS p
    JOIN loyalty_members AS l ON p.customer_id = l.customer_id
    JOIN menu AS m ON p.product_id = m.product_id
),
detail AS (
    SELECT
        customer_id,
        CASE
            WHEN product_name IN ('sushi') AND order_date < join_date THEN SUM(price) * 20
            WHEN product_name IN ('ramen', 'curry') AND order_date < join_date THEN SUM(price) * 10
            WHEN order_date >= join_date THEN SUM(price) * 20
        END AS points
    FROM member_paired
    WHERE order_date < DATE '2021-01-31'
    GROUP BY customer_id, product_name, order_date, join_date
),
promo AS (
    SELECT customer_id, SUM(points) AS promo_points FROM detail GROUP BY customer_id
),
customers AS (SELECT DISTINCT customer_id FROM purchases)
SELECT c.customer_id,
       CAST(s.amount_spent AS BIGINT) AS amount_spent,
       CAST(v.days_visited AS BIGINT) AS days_visited,
       CAST(t.total_points AS BIGINT) AS total_points,
       CAST(pr.promo_points AS BIGINT) AS promo_points
FROM customers AS c
LEFT JOIN spend AS s ON c.customer_id IS NOT DISTINCT FROM s.customer_id
LEFT JOIN visits AS v ON c.customer_id IS NOT DISTINCT FROM v.customer_id
LEFT JOIN points AS t ON c.customer_id IS NOT DISTINCT FROM t.customer_id
LEFT JOIN promo AS pr ON c.customer_id IS NOT DISTINCT FROM pr.customer_id
