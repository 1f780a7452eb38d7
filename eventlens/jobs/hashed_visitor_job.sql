-- Distinct bitmap positions of page viewers per UTC hour over the valid behaviour feed lines.
WITH parsed_behavior_events AS (
SELECT user_id, item_id, category_id, behavior, epoch(ts)::BIGINT AS ts FROM (
WITH src AS (
  SELECT string_split(line, ',') AS f FROM feed_lines WHERE feed = 'behavior'
), t AS (
  SELECT len(f) AS n,
    CASE WHEN regexp_full_match(trim(f[1], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[1], ' ') AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(trim(f[2], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[2], ' ') AS BIGINT) END AS item_id,
    CASE WHEN regexp_full_match(trim(f[3], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[3], ' ') AS INTEGER) END AS category_id,
    NULLIF(trim(f[4], ' '), '') AS behavior,
    CASE WHEN abs(CASE WHEN regexp_full_match(trim(f[5], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[5], ' ') AS BIGINT) END) <= 9223372036854 THEN make_timestamp((CASE WHEN regexp_full_match(trim(f[5], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[5], ' ') AS BIGINT) END) * 1000000) END AS ts
  FROM src
)
SELECT user_id, item_id, category_id, behavior, ts FROM t WHERE n >= 5 AND user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND behavior IS NOT NULL AND ts IS NOT NULL
)
),
pv AS (
  SELECT floor(ts / 3600)::BIGINT AS h,
         list_reduce(list_transform(string_split(user_id::VARCHAR, ''), lambda c: ascii(c)::BIGINT),
                     lambda a, c: (a * 61 + c) % 536870912, 0::BIGINT) AS pos
  FROM parsed_behavior_events WHERE trim(behavior, ' ') = 'pv' AND user_id IS NOT NULL
)
SELECT make_timestamp(h * 3600000000) AS window_start, make_timestamp((h + 1) * 3600000000) AS window_end,
       count(DISTINCT pos)::BIGINT AS hashed_visitors
FROM pv GROUP BY h
