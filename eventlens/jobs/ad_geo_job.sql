-- Capped clicks per province, 1 hour windows sliding by 5 s, over the valid ad-click feed lines.
WITH parsed_ad_clicks AS (
SELECT user_id, ad_id, province, city, epoch(ts)::BIGINT AS ts FROM (
WITH src AS (
  SELECT string_split(line, ',') AS f FROM feed_lines WHERE feed = 'ad_click'
), t AS (
  SELECT len(f) AS n,
    CASE WHEN regexp_full_match(trim(f[1], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[1], ' ') AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(trim(f[2], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[2], ' ') AS BIGINT) END AS ad_id,
    NULLIF(trim(f[3], ' '), '') AS province,
    NULLIF(trim(f[4], ' '), '') AS city,
    CASE WHEN abs(CASE WHEN regexp_full_match(trim(f[5], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[5], ' ') AS BIGINT) END) <= 9223372036854 THEN make_timestamp((CASE WHEN regexp_full_match(trim(f[5], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[5], ' ') AS BIGINT) END) * 1000000) END AS ts
  FROM src
)
SELECT user_id, ad_id, province, city, ts FROM t WHERE n >= 5 AND user_id IS NOT NULL AND ad_id IS NOT NULL AND province IS NOT NULL AND ts IS NOT NULL
)
),
c AS (
  SELECT trim(province, ' ') AS province, ts,
         row_number() OVER (PARTITION BY user_id, ad_id, floor(ts / 86400)
                            ORDER BY ts, trim(province, ' '), city NULLS FIRST) AS n
  FROM parsed_ad_clicks
), ends AS (
  SELECT province, (floor(ts / 5)::BIGINT + g.i) * 5 AS we FROM c CROSS JOIN range(1, 721) AS g(i) WHERE n <= 100
)
SELECT make_timestamp((we - 3600) * 1000000) AS window_start, make_timestamp(we * 1000000) AS window_end,
       province, count(*)::BIGINT AS clicks
FROM ends GROUP BY we, province
