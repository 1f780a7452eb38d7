-- Every pay (non-empty tx_id) and receipt with equal tx_id and receipt time within [pay - 5 s, pay + 5 s].
SELECT p.order_id, p.tx_id, make_timestamp(p.ts * 1000000) AS pay_time, r.pay_channel,
       make_timestamp(r.ts * 1000000) AS receipt_time
FROM order_events p JOIN receipts r ON p.tx_id = r.tx_id AND r.ts BETWEEN p.ts - 5 AND p.ts + 5
WHERE p.tx_id IS NOT NULL AND p.tx_id <> ''
