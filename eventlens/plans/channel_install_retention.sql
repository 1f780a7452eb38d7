-- Installs per day and channel, and those that the same user undoes within 24 hours.
WITH installs AS (
  SELECT channel, CAST(ts AS DATE) AS day, EXISTS (
    SELECT 1 FROM marketing_events u WHERE u.behavior = 'UNINSTALL' AND u.user_id = i.user_id AND u.ts > i.ts AND u.ts <= i.ts + INTERVAL 24 HOUR) AS gone
  FROM marketing_events i WHERE behavior = 'INSTALL'
)
SELECT day, channel, count(*) AS installs, count(*) FILTER (gone) AS lost, (count(*) - count(*) FILTER (gone)) / count(*) AS retention
FROM installs GROUP BY day, channel
