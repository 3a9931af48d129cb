-- Spend and visit days before and after joining, per current member.
WITH current_members AS (
    SELECT customer_id, join_date
    FROM loyalty_members
    QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
),
members AS (SELECT * FROM current_members WHERE join_date IS NOT NULL),
spend AS (
    SELECT c.customer_id,
           SUM(m.price) FILTER (WHERE p.order_date < c.join_date) AS spend_before,
           SUM(m.price) FILTER (WHERE p.order_date >= c.join_date) AS spend_after
    FROM members AS c
    JOIN purchases AS p ON p.customer_id = c.customer_id
    JOIN menu AS m ON m.product_id = p.product_id
    WHERE p.order_date IS NOT NULL
    GROUP BY c.customer_id
),
days AS (
    SELECT c.customer_id,
           COUNT(DISTINCT p.order_date) FILTER (WHERE p.order_date < c.join_date) AS days_before,
           COUNT(DISTINCT p.order_date) FILTER (WHERE p.order_date >= c.join_date) AS days_after
    FROM members AS c
    JOIN purchases AS p ON p.customer_id = c.customer_id
    WHERE p.order_date IS NOT NULL
    GROUP BY c.customer_id
)
SELECT c.customer_id, c.join_date,
       CAST(COALESCE(s.spend_before, 0) AS BIGINT) AS spend_before,
       CAST(COALESCE(s.spend_after, 0) AS BIGINT) AS spend_after,
       CAST(COALESCE(d.days_before, 0) AS BIGINT) AS days_before,
       CAST(COALESCE(d.days_after, 0) AS BIGINT) AS days_after
FROM members AS c
LEFT JOIN spend AS s ON c.customer_id = s.customer_id
LEFT JOIN days AS d ON c.customer_id = d.customer_id
