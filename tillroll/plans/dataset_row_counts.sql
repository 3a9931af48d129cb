-- Rows per table of the data set.
SELECT 'purchases' AS table_name, COUNT(*) AS row_count FROM purchases
UNION ALL SELECT 'menu', COUNT(*) FROM menu
UNION ALL SELECT 'loyalty_members', COUNT(*) FROM loyalty_members
UNION ALL SELECT 'customer_transactions', COUNT(*) FROM customer_transactions
UNION ALL SELECT 'customer_nodes', COUNT(*) FROM customer_nodes
UNION ALL SELECT 'regions', COUNT(*) FROM regions
