-- Purchases of product ids missing from the menu.
SELECT product_id, COUNT(*) AS purchase_rows, COUNT(DISTINCT customer_id) AS customers,
       MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date
FROM purchases AS p
WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM menu AS m WHERE m.product_id = p.product_id)
GROUP BY product_id
