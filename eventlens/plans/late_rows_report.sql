-- Rows that arrive later than the streaming jobs wait, per table and UTC hour of their event time.
WITH access AS (
  SELECT ingest_seq, string_split(line, ' ') AS f FROM access_arrivals
), arrivals AS (
  SELECT 'behavior_arrivals' AS source, ingest_seq, ts * 1000000 AS t, 1000 AS delay, 0 AS more FROM behavior_arrivals
  UNION ALL SELECT 'ad_click_arrivals', ingest_seq, ts * 1000000, 1000, 0 FROM ad_click_arrivals
  UNION ALL SELECT 'login_arrivals', ingest_seq, ts * 1000000, 5000000, 0 FROM login_arrivals
  UNION ALL SELECT 'order_arrivals', ingest_seq, ts * 1000000, 1000, 0 FROM order_arrivals
  UNION ALL SELECT 'receipt_arrivals', ingest_seq, ts * 1000000, 1000, 0 FROM receipt_arrivals
  UNION ALL SELECT 'marketing_arrivals', ingest_seq, epoch_us(ts), 1000, 0 FROM marketing_arrivals
  UNION ALL SELECT 'access_arrivals', ingest_seq, epoch_us(try_strptime(f[4], '%d/%m/%Y:%H:%M:%S')), 1000000, 60000000
  FROM access WHERE len(f) >= 7 AND regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
), lags AS (
  SELECT *, greatest(coalesce(max(t) OVER (PARTITION BY source ORDER BY ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - t, 0), 0) AS lag
  FROM arrivals WHERE t IS NOT NULL
)
SELECT source, make_timestamp(t // 3600000000 * 3600000000) AS hour, count(*) AS events, count(*) FILTER (lag > delay) AS late,
       count(*) FILTER (lag > delay + more) AS droppable, max(lag) // 1000 AS max_lag_ms
FROM lags GROUP BY source, hour
