-- Installs per day, credited to the channel of the user's latest click at or before them.
WITH clicks AS (
  SELECT user_id, ts, min(channel) AS channel FROM marketing_events WHERE behavior = 'CLICK' GROUP BY user_id, ts
), credited AS (
  SELECT i.ts, i.channel, c.channel AS click_channel, epoch_us(i.ts) - epoch_us(c.ts) AS delay
  FROM (SELECT * FROM marketing_events WHERE behavior = 'INSTALL') i ASOF LEFT JOIN clicks c ON i.user_id = c.user_id AND i.ts >= c.ts
)
SELECT ts::DATE AS day, channel AS install_channel, click_channel, count(*) AS installs, avg(delay) / 1000000 AS mean_delay_s
FROM credited GROUP BY ALL
