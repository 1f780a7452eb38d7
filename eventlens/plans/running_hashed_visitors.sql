-- After every page view, distinct positions so far in its UTC hour, in (ts, user_id) order.
WITH pv AS (
  SELECT floor(ts / 3600)::BIGINT AS h, user_id, ts,
         list_reduce(list_transform(string_split(user_id::VARCHAR, ''), lambda c: ascii(c)::BIGINT),
                     lambda a, c: (a * 61 + c) % 536870912, 0::BIGINT) AS pos
  FROM behavior_events WHERE trim(behavior, ' ') = 'pv' AND user_id IS NOT NULL
), firsts AS (
  SELECT h, pos, min((ts, user_id)) AS f FROM pv GROUP BY h, pos
), marks AS (
  SELECT p.*, CASE WHEN (p.ts, p.user_id) = f.f THEN 1 ELSE 0 END AS first_row,
         row_number() OVER (PARTITION BY p.h, p.pos, p.ts, p.user_id) AS dup
  FROM pv p JOIN firsts f USING (h, pos)
)
SELECT make_timestamp(h * 3600000000) AS window_start, make_timestamp((h + 1) * 3600000000) AS window_end,
       user_id, make_timestamp(ts * 1000000) AS ts,
       sum(CASE WHEN first_row = 1 AND dup = 1 THEN 1 ELSE 0 END) OVER (
         PARTITION BY h ORDER BY ts, user_id RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS so_far
FROM marks
