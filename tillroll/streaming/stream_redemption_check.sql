-- Each redemption is judged on the rows of both feeds that arrived before its own deadline.
WITH ends AS (
    SELECT LEAST((SELECT MAX(ingested_at) FROM purchases), (SELECT MAX(received_at) FROM point_redemptions)) AS seen
),
versions AS (
    SELECT DISTINCT *, CAST(redeemed_on + INTERVAL 4 DAY AS TIMESTAMPTZ) AS deadline FROM point_redemptions
)
SELECT v.redemption_id, v.customer_id, v.redeemed_on, v.points
FROM versions AS v
WHERE v.received_at < v.deadline AND v.deadline <= (SELECT seen FROM ends)
  AND v.customer_id IS NOT NULL AND v.points > 0
  AND NOT EXISTS (
      SELECT 1 FROM versions AS w
      WHERE w.redemption_id = v.redemption_id AND w.received_at > v.received_at AND w.received_at < v.deadline)
  AND NOT EXISTS (
      SELECT 1 FROM purchases AS p
      WHERE p.customer_id = v.customer_id AND p.order_date BETWEEN v.redeemed_on - 30 AND v.redeemed_on AND p.ingested_at < v.deadline)
