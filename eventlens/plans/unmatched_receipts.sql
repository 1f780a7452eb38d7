-- Receipts with no pay of equal tx_id within 5 s.
SELECT r.tx_id, r.pay_channel, make_timestamp(r.ts * 1000000) AS receipt_time
FROM receipts r
WHERE NOT EXISTS (SELECT 1 FROM order_events p
                  WHERE p.tx_id IS NOT NULL AND p.tx_id <> '' AND r.tx_id = p.tx_id AND abs(r.ts - p.ts) <= 5)
