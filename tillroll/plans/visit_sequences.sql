-- Every three visits of a customer that lie close enough are looked at.
WITH names AS (
    SELECT DISTINCT product_id, product_name FROM menu WHERE product_name IS NOT NULL
),
bought AS (
    SELECT DISTINCT customer_id, order_date AS day, product_name AS item
    FROM purchases JOIN names USING (product_id) WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
two AS (
    SELECT a.customer_id, a.day AS first_day, a.item AS first_item, b.item AS next_item, MIN(b.day) AS next_day
    FROM bought AS a JOIN bought AS b ON a.customer_id = b.customer_id AND b.day BETWEEN a.day + 1 AND a.day + 30
    GROUP BY ALL
),
counted AS (
    SELECT first_item, next_item, COUNT(DISTINCT customer_id) AS customers_two FROM two GROUP BY ALL
)
SELECT first_item, next_item, c.item AS third_item, COUNT(DISTINCT customer_id) AS customers, customers_two,
       COUNT(DISTINCT customer_id) / customers_two AS share
FROM two JOIN bought AS c USING (customer_id) JOIN counted USING (first_item, next_item)
WHERE c.day > next_day AND c.day <= first_day + 30
GROUP BY first_item, next_item, third_item, customers_two
