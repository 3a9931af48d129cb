-- Final state: distinct visit days per customer over the whole feed.
SELECT customer_id, COUNT(DISTINCT order_date) AS days_visited
FROM purchases
GROUP BY customer_id
