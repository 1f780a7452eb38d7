-- Top 3 items per 1 hour window sliding by 5 s over the valid behaviour feed lines.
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
  SELECT item_id, ts FROM parsed_behavior_events WHERE trim(behavior, ' ') = 'pv'
), ends AS (
  SELECT item_id, (floor(ts / 5)::BIGINT + g.i) * 5 AS we
  FROM pv CROSS JOIN range(1, 721) AS g(i)
), counts AS (
  SELECT we, item_id, count(*) AS views FROM ends GROUP BY we, item_id
), ranked AS (
  SELECT we, item_id, views, row_number() OVER (PARTITION BY we ORDER BY views DESC, item_id) AS rnk
  FROM counts
)
SELECT make_timestamp(we * 1000000) AS window_end, rnk::INTEGER AS rank, item_id, views::BIGINT AS views
FROM ranked WHERE rnk <= 3
