-- Both attempts (ip, ts) of each adjacent 'fail' pair of a user less than 2 s apart.
WITH o AS (
  SELECT user_id, event_type, ts, ip,
         lag(event_type) OVER w AS prev_type, lag(ts) OVER w AS prev_ts, lag(ip) OVER w AS prev_ip
  FROM login_events
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_type, ip NULLS FIRST)
)
SELECT user_id, {'ip': prev_ip, 'ts': make_timestamp(prev_ts * 1000000)} AS first_attempt,
       {'ip': ip, 'ts': make_timestamp(ts * 1000000)} AS second_attempt
FROM o WHERE event_type = 'fail' AND prev_type = 'fail' AND ts - prev_ts < 2
