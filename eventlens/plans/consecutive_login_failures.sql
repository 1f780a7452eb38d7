-- Adjacent attempts of a user that are both 'fail' and less than 2 s apart.
WITH o AS (
  SELECT user_id, event_type, ts,
         lag(event_type) OVER w AS prev_type, lag(ts) OVER w AS prev_ts
  FROM login_events
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_type, ip NULLS FIRST)
)
SELECT user_id, make_timestamp(prev_ts * 1000000) AS first_fail_time, make_timestamp(ts * 1000000) AS last_fail_time,
       'login fail in 2 seconds.' AS message
FROM o WHERE event_type = 'fail' AND prev_type = 'fail' AND ts - prev_ts < 2
