-- The menu export unchanged.
SELECT product_id, product_name, price, updated_at FROM menu
