-- Recency, frequency and money per customer.
WITH paired AS (
    SELECT p.customer_id, p.order_date, p.product_id, m.product_name, m.price
    FROM purchases AS p
    JOIN menu AS m ON p.product_id = m.product_id
),
base AS (
    SELECT customer_id, MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date,
           COUNT(DISTINCT order_date) AS visit_days, COUNT(*) AS units
    FROM purchases
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
),
spend AS (
    SELECT customer_id, SUM(price) AS amount_spent
    FROM paired
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT b.customer_id, b.first_order_date, b.last_order_date, b.visit_days, b.units,
       CAST(s.amount_spent AS BIGINT) AS amount_spent
FROM base AS b
LEFT JOIN spend AS s ON b.customer_id = s.customer_id
