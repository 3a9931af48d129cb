-- The latest membership row of each customer.
SELECT customer_id, join_date, updated_at
FROM loyalty_members
QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
