-- One text block per window end of the 1 hour / 5 s top-3 item ranking.
WITH pv AS (
  SELECT item_id, ts FROM behavior_events WHERE trim(behavior, ' ') = 'pv'
), ends AS (
  SELECT item_id, (floor(ts / 5)::BIGINT + g.i) * 5 AS we FROM pv CROSS JOIN range(1, 721) AS g(i)
), counts AS (
  SELECT we, item_id, count(*) AS views FROM ends GROUP BY we, item_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY we ORDER BY views DESC, item_id) AS rnk FROM counts
)
SELECT make_timestamp(we * 1000000) AS window_end,
       'time: ' || strftime(make_timestamp(we * 1000000), '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('No' || rnk || ': item_id=' || item_id || ' views=' || views, chr(10) ORDER BY rnk)
       || chr(10) || repeat('=', 18) AS report
FROM ranked WHERE rnk <= 3 GROUP BY we
