-- Distinct purchase days per customer, purchases only.
SELECT customer_id, COUNT(DISTINCT order_date) AS days_visited
FROM purchases
GROUP BY customer_id
