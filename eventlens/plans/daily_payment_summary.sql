-- Orders per UTC day of their earlier of create and first pay, by status and receipt confirmation.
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
), st AS (
  SELECT s.*, r_ts,
         CASE WHEN c IS NOT NULL AND p IS NOT NULL AND p < c + 900 THEN 'paid'
              WHEN c IS NOT NULL AND p IS NOT NULL THEN 'paid_late'
              WHEN c IS NOT NULL THEN 'timeout' ELSE 'pay_without_create' END AS status
  FROM s LEFT JOIN r USING (order_id)
)
SELECT (DATE '1970-01-01' + floor(least(coalesce(c, p), coalesce(p, c)) / 86400)::INTEGER) AS day,
       count(*)::BIGINT AS orders,
       count(*) FILTER (WHERE status = 'paid')::BIGINT AS paid,
       count(*) FILTER (WHERE status = 'paid_late')::BIGINT AS paid_late,
       count(*) FILTER (WHERE status = 'timeout')::BIGINT AS timeout,
       count(*) FILTER (WHERE status = 'pay_without_create')::BIGINT AS pay_without_create,
       count(*) FILTER (WHERE r_ts IS NOT NULL)::BIGINT AS reconciled
FROM st GROUP BY 1
