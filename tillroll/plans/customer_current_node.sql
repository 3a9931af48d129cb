-- Each account's latest allocation with its region name.
WITH current_node AS (
    SELECT n.customer_id, n.region_id, n.node_id, n.start_date, n.end_date, r.region_name
    FROM customer_nodes AS n
    LEFT JOIN regions AS r ON n.region_id = r.region_id
    WHERE n.start_date IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY n.customer_id
                               ORDER BY n.start_date DESC, n.end_date DESC NULLS FIRST, n.region_id, n.node_id) = 1
)
SELECT customer_id, region_id, node_id, start_date, end_date, region_name
FROM current_node
