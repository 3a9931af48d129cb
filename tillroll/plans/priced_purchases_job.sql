-- The listing in force is looked up for every purchase day.
WITH priced AS (
    SELECT d.product_id, d.order_date, arg_max(ROW(m.product_name, m.price), m.updated_at) AS listing
    FROM (SELECT DISTINCT product_id, order_date FROM purchases) AS d
    JOIN menu AS m ON m.product_id = d.product_id AND m.updated_at < CAST(d.order_date AS TIMESTAMPTZ)
    GROUP BY 1, 2
)
SELECT p.customer_id, p.order_date, p.product_id, p.ingested_at, listing[1] AS product_name, listing[2] AS price
FROM purchases AS p LEFT JOIN priced AS l ON l.product_id = p.product_id AND l.order_date = p.order_date
