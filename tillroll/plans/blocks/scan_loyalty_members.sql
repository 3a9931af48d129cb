-- All rows and columns of loyalty_members.
SELECT customer_id, join_date, updated_at FROM loyalty_members
