-- All rows and columns of menu.
SELECT product_id, product_name, price, updated_at FROM menu
