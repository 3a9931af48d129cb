-- The membership feed unchanged.
SELECT customer_id, join_date, updated_at FROM loyalty_members
