-- Allocations to node 1.
SELECT customer_id, region_id, node_id, start_date, end_date
FROM customer_nodes
WHERE node_id = 1
