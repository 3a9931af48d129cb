-- Spend per customer and month with a running total.
WITH paired AS (
    SELECT p.customer_id, p.order_date, p.product_id, m.product_name, m.price
    FROM purchases AS p
    JOIN menu AS m ON p.product_id = m.product_id
),
spend AS (
    SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month_start,
           COALESCE(SUM(price), 0) AS spend
    FROM paired
    WHERE order_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT customer_id, month_start, CAST(spend AS BIGINT) AS spend,
       CAST(SUM(spend) OVER (PARTITION BY customer_id ORDER BY month_start
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_spend
FROM spend
