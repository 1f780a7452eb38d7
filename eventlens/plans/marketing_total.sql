-- Non-uninstall marketing events over all channels, 1 hour windows sliding by 10 s.
WITH ev AS (
  SELECT epoch_ms(ts) AS t FROM marketing_events WHERE behavior <> 'UNINSTALL'
), ends AS (
  SELECT (floor(t / 10000)::BIGINT + g.i) * 10000 AS we FROM ev CROSS JOIN range(1, 361) AS g(i)
)
SELECT make_timestamp((we - 3600000) * 1000) AS window_start, make_timestamp(we * 1000) AS window_end,
       count(*)::BIGINT AS events
FROM ends GROUP BY we
