-- Matched pairs within 5 s, plus pays and receipts with no match, labelled by status.
WITH pays AS (
  SELECT order_id, tx_id, ts FROM order_events WHERE tx_id IS NOT NULL AND tx_id <> ''
)
SELECT p.tx_id, 'matched' AS status, p.order_id, make_timestamp(p.ts * 1000000) AS pay_time, r.pay_channel,
       make_timestamp(r.ts * 1000000) AS receipt_time
FROM pays p JOIN receipts r ON p.tx_id = r.tx_id AND abs(r.ts - p.ts) <= 5
UNION ALL
SELECT p.tx_id, 'unmatched_pay', p.order_id, make_timestamp(p.ts * 1000000), NULL, NULL
FROM pays p WHERE NOT EXISTS (SELECT 1 FROM receipts r WHERE r.tx_id = p.tx_id AND abs(r.ts - p.ts) <= 5)
UNION ALL
SELECT r.tx_id, 'unmatched_receipt', NULL, NULL, r.pay_channel, make_timestamp(r.ts * 1000000)
FROM receipts r WHERE NOT EXISTS (SELECT 1 FROM pays p WHERE r.tx_id = p.tx_id AND abs(r.ts - p.ts) <= 5)
