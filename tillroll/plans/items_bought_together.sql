WITH items AS (
    SELECT DISTINCT customer_id, order_date, product_name
    FROM purchases JOIN menu USING (product_id)
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND product_name IS NOT NULL
),
single AS (SELECT product_name, COUNT(*) AS baskets FROM items GROUP BY 1),
pairs AS (
    SELECT a.product_name AS item_a, b.product_name AS item_b, COUNT(*) AS baskets_both
    FROM items AS a JOIN items AS b USING (customer_id, order_date)
    WHERE a.product_name < b.product_name GROUP BY 1, 2
)
SELECT item_a, item_b, a.baskets AS baskets_a, b.baskets AS baskets_b, baskets_both,
       CAST(baskets_both AS DOUBLE) * (SELECT COUNT(*) FROM (SELECT DISTINCT customer_id, order_date FROM items))
           / (CAST(a.baskets AS DOUBLE) * b.baskets) AS lift
FROM pairs JOIN single AS a ON a.product_name = item_a JOIN single AS b ON b.product_name = item_b
