-- All rows and columns of customer_nodes.
SELECT customer_id, region_id, node_id, start_date, end_date FROM customer_nodes
