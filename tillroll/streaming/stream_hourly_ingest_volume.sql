-- Rows per UTC arrival hour, and those whose order day is over two days before the arrival day.
WITH rows AS (
    SELECT to_timestamp(FLOOR(epoch(ingested_at) / 3600) * 3600) AS hour_start,
           DATE '1970-01-01' + CAST(FLOOR(epoch(ingested_at) / 86400) AS INTEGER) AS arrival_day,
           order_date
    FROM purchases
)
SELECT hour_start, COUNT(*) AS arrived_rows,
       COUNT(*) FILTER (WHERE order_date IS NOT NULL AND order_date < arrival_day - 2) AS late_rows
FROM rows
GROUP BY hour_start
