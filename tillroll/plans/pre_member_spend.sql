-- Distinct products and spend of each member before joining.
WITH member_paired AS (
    SELECT p.customer_id, p.order_date, p.product_id, m.product_name, m.price, l.join_date
    FROM purchases AS p
    JOIN loyalty_members AS l ON p.customer_id = l.customer_id
    JOIN menu AS m ON p.product_id = m.product_id
)
SELECT customer_id, COUNT(DISTINCT product_id) AS unique_items, CAST(SUM(price) AS BIGINT) AS amount_spent
FROM member_paired
WHERE order_date < join_date
GROUP BY customer_id
