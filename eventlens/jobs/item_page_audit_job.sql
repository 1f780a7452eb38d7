-- Item pages requested and page views, per day and item.
WITH src AS (
  SELECT string_split(line, ' ') AS f FROM access_log
), timed AS (
  SELECT f, CASE WHEN regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') END AS ts
  FROM src WHERE len(f) >= 7
), both_logs AS (
  SELECT ts::DATE AS day, try_cast(split_part(f[7], '?', 1)[7:] AS BIGINT) AS item_id, 1 AS asked
  FROM timed WHERE ts IS NOT NULL AND f[6] = 'GET' AND regexp_full_match(split_part(f[7], '?', 1), '/item/[0-9]+')
  UNION ALL
  SELECT make_timestamp(ts * 1000000)::DATE, item_id, 0 FROM behavior_events WHERE trim(behavior, ' ') = 'pv'
)
SELECT day, item_id, sum(asked)::BIGINT AS requests, sum(1 - asked)::BIGINT AS page_views
FROM both_logs WHERE item_id IS NOT NULL OR asked = 0 GROUP BY day, item_id
