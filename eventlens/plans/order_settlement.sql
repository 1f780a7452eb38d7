-- Final status per order, with the first pay's tx_id and its earliest receipt within 5 s.
WITH f AS (
  SELECT order_id, min(ts) FILTER (WHERE event_type = 'create') AS c,
         min((ts, tx_id IS NULL, tx_id)) FILTER (WHERE event_type = 'pay') AS fp
  FROM order_events GROUP BY order_id
), s AS (
  SELECT order_id, c, fp[1] AS p, CASE WHEN fp[3] <> '' THEN fp[3] END AS tx FROM f
  WHERE c IS NOT NULL OR fp IS NOT NULL
), r AS (
  SELECT s.order_id, min(rc.ts) AS r_ts FROM s JOIN receipts rc ON rc.tx_id = s.tx AND abs(rc.ts - s.p) <= 5
  GROUP BY s.order_id
)
SELECT s.order_id,
       CASE WHEN c IS NOT NULL AND p IS NOT NULL AND p < c + 900 THEN 'paid'
            WHEN c IS NOT NULL AND p IS NOT NULL THEN 'paid_late'
            WHEN c IS NOT NULL THEN 'timeout' ELSE 'pay_without_create' END AS status,
       make_timestamp(c * 1000000) AS create_time, make_timestamp(p * 1000000) AS pay_time, tx AS tx_id,
       make_timestamp(r_ts * 1000000) AS receipt_time, r_ts IS NOT NULL AS reconciled
FROM s LEFT JOIN r USING (order_id)
