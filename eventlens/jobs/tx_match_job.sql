-- Reconciliation within 5 s over the valid order and receipt feed lines.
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
parsed_receipts AS (
SELECT tx_id, pay_channel, epoch(ts)::BIGINT AS ts FROM (
WITH src AS (
  SELECT string_split(line, ',') AS f FROM feed_lines WHERE feed = 'receipt'
), t AS (
  SELECT len(f) AS n,
    NULLIF(trim(f[1], ' '), '') AS tx_id,
    NULLIF(trim(f[2], ' '), '') AS pay_channel,
    CASE WHEN abs(CASE WHEN regexp_full_match(trim(f[3], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[3], ' ') AS BIGINT) END) <= 9223372036854 THEN make_timestamp((CASE WHEN regexp_full_match(trim(f[3], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[3], ' ') AS BIGINT) END) * 1000000) END AS ts
  FROM src
)
SELECT tx_id, pay_channel, ts FROM t WHERE n >= 3 AND tx_id IS NOT NULL AND pay_channel IS NOT NULL AND ts IS NOT NULL
)
),
pays AS (
  SELECT order_id, tx_id, ts FROM parsed_order_events WHERE tx_id IS NOT NULL AND tx_id <> ''
)
SELECT p.tx_id, 'matched' AS status, p.order_id, make_timestamp(p.ts * 1000000) AS pay_time, r.pay_channel,
       make_timestamp(r.ts * 1000000) AS receipt_time
FROM pays p JOIN parsed_receipts r ON p.tx_id = r.tx_id AND abs(r.ts - p.ts) <= 5
UNION ALL
SELECT p.tx_id, 'unmatched_pay', p.order_id, make_timestamp(p.ts * 1000000), NULL, NULL
FROM pays p WHERE NOT EXISTS (SELECT 1 FROM parsed_receipts r WHERE r.tx_id = p.tx_id AND abs(r.ts - p.ts) <= 5)
UNION ALL
SELECT r.tx_id, 'unmatched_receipt', NULL, NULL, r.pay_channel, make_timestamp(r.ts * 1000000)
FROM parsed_receipts r WHERE NOT EXISTS (SELECT 1 FROM pays p WHERE r.tx_id = p.tx_id AND abs(r.ts - p.ts) <= 5)
