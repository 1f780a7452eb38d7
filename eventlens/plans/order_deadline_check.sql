-- Verdict per created order at first create + 900 s; no row when the first pay precedes the first create.
WITH f AS (
  SELECT order_id, min(ts) FILTER (WHERE event_type = 'create') AS c, min(ts) FILTER (WHERE event_type = 'pay') AS p
  FROM order_events GROUP BY order_id
)
SELECT order_id, CASE WHEN p IS NOT NULL AND p <= c + 900 THEN 'paid' ELSE 'timeout' END AS status,
       make_timestamp((c + 900) * 1000000) AS deadline
FROM f WHERE c IS NOT NULL AND (p IS NULL OR p >= c)
