-- Page views, exact visitors, hashed visitors and their difference per UTC hour.
WITH pv AS (
  SELECT floor(ts / 3600)::BIGINT AS h, user_id,
         CASE WHEN user_id IS NOT NULL THEN
           list_reduce(list_transform(string_split(user_id::VARCHAR, ''), lambda c: ascii(c)::BIGINT),
                       lambda a, c: (a * 61 + c) % 536870912, 0::BIGINT) END AS pos
  FROM behavior_events WHERE trim(behavior, ' ') = 'pv'
)
SELECT make_timestamp(h * 3600000000) AS window_start, make_timestamp((h + 1) * 3600000000) AS window_end,
       count(*)::BIGINT AS page_views, count(DISTINCT user_id)::BIGINT AS visitors,
       count(DISTINCT pos)::BIGINT AS hashed_visitors,
       (count(DISTINCT user_id) - count(DISTINCT pos))::BIGINT AS undercount
FROM pv GROUP BY h
