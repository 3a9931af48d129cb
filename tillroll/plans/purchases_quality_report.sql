-- One-row quality summary of purchases.
SELECT
    COUNT(*) AS total_rows,
    COUNT(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
    COUNT(*) FILTER (WHERE order_date IS NULL) AS null_date,
    COUNT(*) FILTER (WHERE product_id IS NULL) AS null_product,
    COUNT(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM menu)) AS unlisted_product,
    COUNT(*) FILTER (WHERE customer_id IS NOT NULL AND NOT regexp_full_match(customer_id, 'C[0-9]{10}')) AS odd_customer_id,
    COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM purchases)) AS repeated_rows,
    COUNT(*) FILTER (WHERE order_date IS NOT NULL
                       AND epoch_us(ingested_at) >= (CAST(order_date - DATE '1970-01-01' AS BIGINT) + 3) * 86400000000) AS late_rows
FROM purchases
