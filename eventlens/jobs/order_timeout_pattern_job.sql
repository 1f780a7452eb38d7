-- Each create with the next pay within 900 s over the valid order feed lines.
WITH parsed_order_events AS (
SELECT order_id, event_type, tx_id, epoch(ts)::BIGINT AS ts FROM (
WITH src AS (
  SELECT string_split(line, ',') AS f FROM feed_lines WHERE feed = 'order'
), t AS (
  SELECT len(f) AS n,
    CASE WHEN regexp_full_match(trim(f[1], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[1], ' ') AS BIGINT) END AS order_id,
    NULLIF(trim(f[2], ' '), '') AS event_type,
    NULLIF(trim(f[3], ' '), '') AS tx_id,
    CASE WHEN abs(CASE WHEN regexp_full_match(trim(f[4], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[4], ' ') AS BIGINT) END) <= 9223372036854 THEN make_timestamp((CASE WHEN regexp_full_match(trim(f[4], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[4], ' ') AS BIGINT) END) * 1000000) END AS ts
  FROM src
)
SELECT order_id, event_type, tx_id, ts FROM t WHERE n >= 4 AND order_id IS NOT NULL AND event_type IS NOT NULL AND ts IS NOT NULL
)
),
o AS (
  SELECT order_id, event_type, ts,
         row_number() OVER (PARTITION BY order_id ORDER BY ts, CASE WHEN event_type = 'create' THEN 0 ELSE 1 END,
                            tx_id NULLS FIRST) AS pos
  FROM parsed_order_events WHERE event_type IN ('create', 'pay')
), nxt AS (
  SELECT c.order_id, c.ts AS c_ts, c.pos,
         (SELECT min_by(p.ts, p.pos) FROM o p WHERE p.order_id = c.order_id AND p.event_type = 'pay' AND p.pos > c.pos) AS p_ts
  FROM o c WHERE c.event_type = 'create'
)
SELECT order_id, make_timestamp(c_ts * 1000000) AS create_time,
       CASE WHEN p_ts IS NOT NULL AND p_ts - c_ts < 900 THEN make_timestamp(p_ts * 1000000) END AS pay_time,
       CASE WHEN p_ts IS NOT NULL AND p_ts - c_ts < 900 THEN 'payed successfully' ELSE 'timeout' END AS result
FROM nxt
