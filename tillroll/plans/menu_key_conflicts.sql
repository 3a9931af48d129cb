-- Product ids on several menu rows.
WITH latest AS (
    SELECT product_id, price AS latest_price
    FROM menu
    QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY updated_at DESC) = 1
)
SELECT m.product_id, COUNT(*) AS row_count, COUNT(DISTINCT m.price) AS distinct_prices,
       COUNT(DISTINCT m.product_name) AS distinct_names, ANY_VALUE(l.latest_price) AS latest_price
FROM menu AS m
JOIN latest AS l ON m.product_id = l.product_id
GROUP BY m.product_id
HAVING COUNT(*) >= 2
