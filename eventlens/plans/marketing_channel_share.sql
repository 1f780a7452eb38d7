-- Each channel's non-uninstall events, the window total and the share, 1 hour windows sliding by 10 s.
WITH ev AS (
  SELECT channel, epoch_ms(ts) AS t FROM marketing_events WHERE behavior <> 'UNINSTALL'
), ends AS (
  SELECT channel, (floor(t / 10000)::BIGINT + g.i) * 10000 AS we FROM ev CROSS JOIN range(1, 361) AS g(i)
), c AS (
  SELECT we, channel, count(*) AS events FROM ends GROUP BY we, channel
)
SELECT make_timestamp((we - 3600000) * 1000) AS window_start, make_timestamp(we * 1000) AS window_end,
       channel, events::BIGINT AS events, (sum(events) OVER (PARTITION BY we))::BIGINT AS total,
       events / sum(events) OVER (PARTITION BY we) AS share
FROM c
