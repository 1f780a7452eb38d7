-- Page views and visitors per hour, as known at the end of every hour in which some of them arrived.
WITH clocked AS (
  SELECT *, max(ts) OVER (ORDER BY ingest_seq) AS clock FROM behavior_arrivals
), pv AS (
  SELECT user_id, ts // 3600 AS h, clock // 3600 AS l FROM clocked WHERE trim(behavior, ' ') = 'pv'
)
SELECT make_timestamp(k.h * 3600000000) AS hour, make_timestamp(k.l * 3600000000) AS loaded_hour, count(*) AS page_views, count(DISTINCT pv.user_id) AS visitors
FROM (SELECT DISTINCT h, l FROM pv) k JOIN pv ON pv.h = k.h AND pv.l <= k.l GROUP BY k.h, k.l
