-- Members with no purchase under exactly their customer id.
SELECT DISTINCT customer_id
FROM loyalty_members AS l
WHERE NOT EXISTS (SELECT 1 FROM purchases AS p WHERE p.customer_id = l.customer_id)
