-- Each customer's most bought item names, ties kept.
WITH paired AS (
    SELECT p.customer_id, p.order_date, p.product_id, m.product_name, m.price
    FROM purchases AS p
    JOIN menu AS m ON p.product_id = m.product_id
),
counts AS (
    SELECT customer_id, product_name, COUNT(*) AS purchase_count
    FROM paired
    GROUP BY customer_id, product_name
),
ranked AS (
    SELECT *, CAST(RANK() OVER (PARTITION BY customer_id ORDER BY purchase_count DESC) AS INTEGER) AS purchase_rank
    FROM counts
)
SELECT customer_id, product_name, purchase_count, purchase_rank
FROM ranked
WHERE purchase_rank = 1
