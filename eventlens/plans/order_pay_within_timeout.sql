-- Each create with the first later pay of its order (ts, create before pay, tx_id NULL first); matched if < 900 s.
WITH o AS (
  SELECT order_id, event_type, ts,
         row_number() OVER (PARTITION BY order_id ORDER BY ts, CASE WHEN event_type = 'create' THEN 0 ELSE 1 END,
                            tx_id NULLS FIRST) AS pos
  FROM order_events WHERE event_type IN ('create', 'pay')
), nxt AS (
  SELECT c.order_id, c.ts AS c_ts, c.pos,
         (SELECT min_by(p.ts, p.pos) FROM o p WHERE p.order_id = c.order_id AND p.event_type = 'pay' AND p.pos > c.pos) AS p_ts
  FROM o c WHERE c.event_type = 'create'
)
SELECT order_id, make_timestamp(c_ts * 1000000) AS create_time,
       CASE WHEN p_ts IS NOT NULL AND p_ts - c_ts < 900 THEN make_timestamp(p_ts * 1000000) END AS pay_time,
       CASE WHEN p_ts IS NOT NULL AND p_ts - c_ts < 900 THEN 'matched' ELSE 'timeout' END AS status
FROM nxt
