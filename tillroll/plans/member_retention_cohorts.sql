WITH members AS (
    SELECT customer_id, arg_max(ROW(join_date), updated_at)[1] AS join_date FROM loyalty_members WHERE customer_id IS NOT NULL GROUP BY 1
),
joined AS (SELECT *, CAST(date_trunc('month', join_date) AS DATE) AS join_month FROM members WHERE join_date IS NOT NULL),
sizes AS (SELECT join_month, COUNT(*) AS members FROM joined GROUP BY 1)
SELECT join_month, CAST(date_diff('month', join_month, order_date) AS INTEGER) AS months_since, members,
       COUNT(DISTINCT customer_id) AS active_members, COUNT(DISTINCT customer_id) / members AS retention
FROM joined JOIN sizes USING (join_month) JOIN purchases USING (customer_id)
WHERE order_date >= join_date GROUP BY 1, 2, 3
