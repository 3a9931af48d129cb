-- Item names ranked by units within each month.
WITH paired AS (
    SELECT p.customer_id, p.order_date, p.product_id, m.product_name, m.price
    FROM purchases AS p
    JOIN menu AS m ON p.product_id = m.product_id
),
units AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, product_name, COUNT(*) AS units
    FROM paired
    WHERE order_date IS NOT NULL AND product_name IS NOT NULL
    GROUP BY 1, 2
)
SELECT month_start, product_name, units,
       CAST(RANK() OVER (PARTITION BY month_start ORDER BY units DESC) AS INTEGER) AS units_rank
FROM units
