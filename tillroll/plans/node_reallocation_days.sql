-- Days on a node before reallocation, per region, over allocations with both dates.
SELECT n.region_id, r.region_name, COUNT(*) AS closed_allocations,
       CAST(SUM(n.end_date - n.start_date + 1) AS BIGINT) AS total_days,
       AVG(n.end_date - n.start_date + 1) AS avg_days_on_node,
       CAST(MAX(n.end_date - n.start_date + 1) AS INTEGER) AS max_days_on_node
FROM customer_nodes AS n
LEFT JOIN regions AS r ON n.region_id = r.region_id
WHERE n.start_date IS NOT NULL AND n.end_date IS NOT NULL
GROUP BY n.region_id, r.region_name
