-- Pays (non-empty tx_id) with no receipt of equal tx_id within 5 s.
SELECT p.order_id, p.tx_id, make_timestamp(p.ts * 1000000) AS pay_time
FROM order_events p
WHERE p.tx_id IS NOT NULL AND p.tx_id <> ''
  AND NOT EXISTS (SELECT 1 FROM receipts r WHERE r.tx_id = p.tx_id AND abs(r.ts - p.ts) <= 5)
