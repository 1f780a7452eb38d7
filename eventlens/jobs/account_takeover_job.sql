-- Successes right after a run of two or more failures, each less than 2 s after the one before.
WITH o AS (
  SELECT *, row_number() OVER w AS n, lag(event_type) OVER w AS before, lag(ts) OVER w AS before_ts
  FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_type NULLS FIRST, ip NULLS FIRST)
), r AS (
  SELECT *, max(CASE WHEN event_type = 'fail' AND NOT coalesce(before = 'fail' AND ts - before_ts < 2, false) THEN n END)
              OVER (PARTITION BY user_id ORDER BY n) AS run
  FROM o
)
SELECT s.user_id, make_timestamp(s.ts * 1000000) AS login_time, s.ip, s.n - f.n AS failures, make_timestamp(f.ts * 1000000) AS first_fail_time,
       make_timestamp(s.before_ts * 1000000) AS last_fail_time,
       CASE WHEN s.ip IS NOT NULL THEN s.n > (SELECT min(e.n) FROM o e WHERE e.user_id = s.user_id AND e.event_type = 'success' AND e.ip = s.ip) END AS known_ip
FROM r s JOIN o f ON f.user_id = s.user_id AND f.n = s.run
WHERE s.event_type = 'success' AND s.before = 'fail' AND s.n - f.n >= 2
