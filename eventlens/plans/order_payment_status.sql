-- Final status per order from its first create c and first pay p, with a 900 s timeout.
WITH f AS (
  SELECT order_id, min(ts) FILTER (WHERE event_type = 'create') AS c, min(ts) FILTER (WHERE event_type = 'pay') AS p
  FROM order_events GROUP BY order_id
)
SELECT order_id,
       CASE WHEN c IS NOT NULL AND p IS NOT NULL AND p < c + 900 THEN 'paid'
            WHEN c IS NOT NULL AND p IS NOT NULL THEN 'paid_late'
            WHEN c IS NOT NULL THEN 'timeout' ELSE 'pay_without_create' END AS status,
       make_timestamp(c * 1000000) AS create_time, make_timestamp(p * 1000000) AS pay_time
FROM f WHERE c IS NOT NULL OR p IS NOT NULL
