-- Final payment status per order over the valid order feed lines.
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
f AS (
  SELECT order_id, min(ts) FILTER (WHERE event_type = 'create') AS c, min(ts) FILTER (WHERE event_type = 'pay') AS p
  FROM parsed_order_events GROUP BY order_id
)
SELECT order_id,
       CASE WHEN c IS NOT NULL AND p IS NOT NULL AND p < c + 900 THEN 'paid'
            WHEN c IS NOT NULL AND p IS NOT NULL THEN 'paid_late'
            WHEN c IS NOT NULL THEN 'timeout' ELSE 'pay_without_create' END AS status,
       make_timestamp(c * 1000000) AS create_time, make_timestamp(p * 1000000) AS pay_time
FROM f WHERE c IS NOT NULL OR p IS NOT NULL
