-- Non-uninstall marketing events per channel and behaviour, 1 hour windows sliding by 10 s (360 per row).
WITH ev AS (
  SELECT channel, behavior, epoch_ms(ts) AS t FROM marketing_events WHERE behavior <> 'UNINSTALL'
), ends AS (
  SELECT channel, behavior, (floor(t / 10000)::BIGINT + g.i) * 10000 AS we FROM ev CROSS JOIN range(1, 361) AS g(i)
)
SELECT make_timestamp((we - 3600000) * 1000) AS window_start, make_timestamp(we * 1000) AS window_end,
       channel, behavior, count(*)::BIGINT AS events
FROM ends GROUP BY we, channel, behavior
