-- Page views of every item in every 1 hour window sliding by 5 minutes.
WITH pv AS (
  SELECT item_id, ts FROM behavior_events WHERE trim(behavior, ' ') = 'pv'
), ends AS (
  SELECT item_id, (floor(ts / 300)::BIGINT + g.i) * 300 AS we FROM pv CROSS JOIN range(1, 13) AS g(i)
)
SELECT make_timestamp((we - 3600) * 1000000) AS window_start, make_timestamp(we * 1000000) AS window_end,
       item_id, count(*)::BIGINT AS views
FROM ends GROUP BY we, item_id
