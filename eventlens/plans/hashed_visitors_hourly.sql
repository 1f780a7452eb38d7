-- Distinct one-hash bitmap positions (seed 61, 2^29 bits) of page-viewing users per UTC hour.
WITH pv AS (
  SELECT floor(ts / 3600)::BIGINT AS h,
         list_reduce(list_transform(string_split(user_id::VARCHAR, ''), lambda c: ascii(c)::BIGINT),
                     lambda a, c: (a * 61 + c) % 536870912, 0::BIGINT) AS pos
  FROM behavior_events WHERE trim(behavior, ' ') = 'pv' AND user_id IS NOT NULL
)
SELECT make_timestamp(h * 3600000000) AS window_start, make_timestamp((h + 1) * 3600000000) AS window_end,
       count(DISTINCT pos)::BIGINT AS hashed_visitors
FROM pv GROUP BY h
