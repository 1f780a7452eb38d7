-- Visits of each user, separated by more than 30 minutes without an event.
WITH seen AS (
  SELECT *, trim(behavior, ' ') AS kind, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS before
  FROM behavior_events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), placed AS (
  SELECT *, sum(CASE WHEN before IS NULL OR ts - before > 1800 THEN 1 ELSE 0 END)
           OVER (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit
  FROM seen
)
SELECT user_id, make_timestamp(min(ts) * 1000000) AS session_start, make_timestamp(max(ts) * 1000000) AS session_end, count(*) AS events,
       count(*) FILTER (kind = 'pv') AS page_views, count(DISTINCT item_id) AS items, count(*) FILTER (kind = 'buy') AS purchases
FROM placed GROUP BY user_id, visit
