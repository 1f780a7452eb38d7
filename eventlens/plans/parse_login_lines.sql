-- Valid lines of the 'login' feed as typed rows: split at ',', trim spaces, fixed layout by position.
WITH src AS (
  SELECT string_split(line, ',') AS f FROM feed_lines WHERE feed = 'login'
), t AS (
  SELECT len(f) AS n,
    CASE WHEN regexp_full_match(trim(f[1], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[1], ' ') AS BIGINT) END AS user_id,
    NULLIF(trim(f[2], ' '), '') AS ip,
    NULLIF(trim(f[3], ' '), '') AS event_type,
    CASE WHEN abs(CASE WHEN regexp_full_match(trim(f[4], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[4], ' ') AS BIGINT) END) <= 9223372036854 THEN make_timestamp((CASE WHEN regexp_full_match(trim(f[4], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[4], ' ') AS BIGINT) END) * 1000000) END AS ts
  FROM src
)
SELECT user_id, ip, event_type, ts FROM t WHERE n >= 4 AND user_id IS NOT NULL AND event_type IS NOT NULL AND ts IS NOT NULL
