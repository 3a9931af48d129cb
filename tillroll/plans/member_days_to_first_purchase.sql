-- Days from joining to the first purchase on or after it.
WITH current_members AS (
    SELECT customer_id, join_date
    FROM loyalty_members
    QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
),
firsts AS (
    SELECT c.customer_id, MIN(p.order_date) AS first_member_date
    FROM current_members AS c
    JOIN purchases AS p ON p.customer_id = c.customer_id
    WHERE p.order_date >= c.join_date
    GROUP BY c.customer_id
)
SELECT c.customer_id, c.join_date, f.first_member_date,
       CAST(f.first_member_date - c.join_date AS INTEGER) AS days_to_first
FROM current_members AS c
LEFT JOIN firsts AS f ON c.customer_id = f.customer_id
WHERE c.join_date IS NOT NULL
