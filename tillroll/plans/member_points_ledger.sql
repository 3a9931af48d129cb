WITH members AS (
    SELECT customer_id, arg_max(ROW(join_date), updated_at)[1] AS join_date FROM loyalty_members WHERE customer_id IS NOT NULL GROUP BY 1
),
priced AS (
    SELECT d.product_id, d.order_date, arg_max(ROW(m.product_name, m.price), m.updated_at) AS listing
    FROM (SELECT DISTINCT product_id, order_date FROM purchases) AS d
    JOIN menu AS m ON m.product_id = d.product_id AND m.updated_at < CAST(d.order_date AS TIMESTAMPTZ)
    GROUP BY 1, 2
),
moves AS (
    SELECT customer_id, order_date AS day, 0 AS redeemed,
           listing[2] * CASE WHEN listing[1] = 'sushi' OR order_date BETWEEN join_date AND join_date + 6 THEN 20 ELSE 10 END AS earned
    FROM purchases JOIN members USING (customer_id) JOIN priced USING (product_id, order_date)
    WHERE listing[2] IS NOT NULL
    UNION ALL
    SELECT customer_id, latest[1], latest[2], 0
    FROM (SELECT redemption_id, arg_max(ROW(redeemed_on, points, customer_id), received_at) AS latest FROM point_redemptions GROUP BY 1)
    JOIN members ON customer_id = latest[3]
    WHERE latest[1] IS NOT NULL AND latest[2] IS NOT NULL
),
spine AS (
    SELECT customer_id, CAST(UNNEST(generate_series(date_trunc('month', MIN(day)), date_trunc('month', MAX(day)), INTERVAL 1 MONTH)) AS DATE) AS month_start
    FROM moves GROUP BY 1
),
monthly AS (
    SELECT customer_id, CAST(date_trunc('month', day) AS DATE) AS month_start, SUM(earned) AS earned, SUM(redeemed) AS redeemed FROM moves GROUP BY 1, 2
)
SELECT customer_id, month_start, CAST(COALESCE(earned, 0) AS BIGINT) AS earned, CAST(COALESCE(redeemed, 0) AS BIGINT) AS redeemed,
       CAST(SUM(COALESCE(earned, 0) - COALESCE(redeemed, 0)) OVER (PARTITION BY customer_id ORDER BY month_start) AS BIGINT) AS balance
FROM spine LEFT JOIN monthly USING (customer_id, month_start)
