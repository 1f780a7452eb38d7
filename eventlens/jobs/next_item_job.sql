-- The five items most often viewed right after each item, at most 1800 s later.
WITH v AS (
  SELECT DISTINCT user_id, item_id, ts FROM behavior_events WHERE user_id IS NOT NULL AND trim(behavior, ' ') = 'pv'
), steps AS (
  SELECT item_id, ts, lead(item_id) OVER w AS next_item_id, lead(ts) OVER w AS next_ts FROM v WINDOW w AS (PARTITION BY user_id ORDER BY ts, item_id)
), moves AS (
  SELECT item_id, next_item_id, count(*) AS moves FROM steps WHERE next_item_id <> item_id AND next_ts - ts <= 1800 GROUP BY item_id, next_item_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY moves DESC, next_item_id))::INT AS rank, next_item_id, moves,
       moves / sum(moves) OVER (PARTITION BY item_id) AS share
FROM moves QUALIFY rank <= 5
