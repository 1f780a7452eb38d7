-- Adjacent failure pairs within 2 s over the valid login feed lines.
WITH parsed_login_events AS (
SELECT user_id, ip, event_type, epoch(ts)::BIGINT AS ts FROM (
WITH src AS (
  SELECT string_split(line, ',') AS f FROM feed_lines WHERE feed = 'login'
), t AS (
  SELECT len(f) AS n,
    CASE WHEN regexp_full_match(trim(f[1], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[1], ' ') AS BIGINT) END AS user_id,
    NULLIF(trim(f[2], ' '), '') AS ip,
    NULLIF(trim(f[3], ' '), '') AS event_type,
    CASE WHEN abs(CASE WHEN regexp_full_match(trim(f[4], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[4], ' ') AS BIGINT) END) <= 9223372036854 THEN make_timestamp((CASE WHEN regexp_full_match(trim(f[4], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[4], ' ') AS BIGINT) END) * 1000000) END AS ts
  FROM src
)
SELECT user_id, ip, event_type, ts FROM t WHERE n >= 4 AND user_id IS NOT NULL AND event_type IS NOT NULL AND ts IS NOT NULL
)
),
o AS (
  SELECT user_id, event_type, ts,
         lag(event_type) OVER w AS prev_type, lag(ts) OVER w AS prev_ts
  FROM parsed_login_events
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_type, ip NULLS FIRST)
)
SELECT user_id, make_timestamp(prev_ts * 1000000) AS first_fail_time, make_timestamp(ts * 1000000) AS last_fail_time,
       'login fail in 2 seconds.' AS message
FROM o WHERE event_type = 'fail' AND prev_type = 'fail' AND ts - prev_ts < 2
