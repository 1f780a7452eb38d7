-- Top 3 items per 1 hour window sliding by 5 s, by brute-force expansion of every page view.
WITH pv AS (
  SELECT item_id, ts FROM behavior_events WHERE trim(behavior, ' ') = 'pv'
), ends AS (
  SELECT item_id, (floor(ts / 5)::BIGINT + g.i) * 5 AS we
  FROM pv CROSS JOIN range(1, 721) AS g(i)
), counts AS (
  SELECT we, item_id, count(*) AS views FROM ends GROUP BY we, item_id
), ranked AS (
  SELECT we, item_id, views, row_number() OVER (PARTITION BY we ORDER BY views DESC, item_id) AS rnk
  FROM counts
)
SELECT make_timestamp(we * 1000000) AS window_end, rnk::INTEGER AS rank, item_id, views::BIGINT AS views
FROM ranked WHERE rnk <= 3
