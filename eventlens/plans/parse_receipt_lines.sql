-- Valid lines of the 'receipt' feed as typed rows: split at ',', trim spaces, fixed layout by position.
WITH src AS (
  SELECT string_split(line, ',') AS f FROM feed_lines WHERE feed = 'receipt'
), t AS (
  SELECT len(f) AS n,
    NULLIF(trim(f[1], ' '), '') AS tx_id,
    NULLIF(trim(f[2], ' '), '') AS pay_channel,
    CASE WHEN abs(CASE WHEN regexp_full_match(trim(f[3], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[3], ' ') AS BIGINT) END) <= 9223372036854 THEN make_timestamp((CASE WHEN regexp_full_match(trim(f[3], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[3], ' ') AS BIGINT) END) * 1000000) END AS ts
  FROM src
)
SELECT tx_id, pay_channel, ts FROM t WHERE n >= 3 AND tx_id IS NOT NULL AND pay_channel IS NOT NULL AND ts IS NOT NULL
