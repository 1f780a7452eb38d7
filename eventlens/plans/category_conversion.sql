-- Viewers of each category, and how many of them later add to the cart or buy there.
WITH events AS (
  SELECT category_id, user_id, trim(behavior, ' ') AS kind, ts FROM behavior_events WHERE user_id IS NOT NULL
), users AS (
  SELECT category_id, user_id, min(ts) FILTER (kind = 'pv') AS v, max(ts) FILTER (kind = 'cart') AS c, max(ts) FILTER (kind = 'buy') AS b
  FROM events GROUP BY category_id, user_id
)
SELECT category_id, count(*) AS viewers, count(*) FILTER (c >= v) AS carted, count(*) FILTER (b >= v) AS buyers, count(*) FILTER (b >= v) / count(*) AS conversion
FROM users WHERE v IS NOT NULL GROUP BY category_id
