-- Valid lines of the 'ad_click' feed as typed rows: split at ',', trim spaces, fixed layout by position.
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
