-- Every rejected raw line of the access log and the five CSV feeds, with its origin and the first failed check.
WITH acc AS (
  SELECT line, string_split(line, ' ') AS f FROM access_log
), acc_checked AS (
  SELECT 'access' AS source, line,
         CASE WHEN len(f) < 7 THEN 'fewer than 7 fields'
              WHEN NOT regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                   OR try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') IS NULL THEN 'bad time' END AS reason
  FROM acc
), feeds AS (
  SELECT feed, line, string_split(line, ',') AS f FROM feed_lines
), feed_checked AS (
  SELECT feed AS source, line,
      CASE WHEN feed = 'behavior' THEN CASE WHEN len(f) < 5 THEN 'fewer than 5 fields' WHEN CASE WHEN regexp_full_match(trim(f[1], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[1], ' ') AS BIGINT) END IS NULL THEN 'bad user_id' WHEN CASE WHEN regexp_full_match(trim(f[2], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[2], ' ') AS BIGINT) END IS NULL THEN 'bad item_id' WHEN CASE WHEN regexp_full_match(trim(f[3], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[3], ' ') AS INTEGER) END IS NULL THEN 'bad category_id' WHEN NULLIF(trim(f[4], ' '), '') IS NULL THEN 'bad behavior' WHEN (CASE WHEN regexp_full_match(trim(f[5], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[5], ' ') AS BIGINT) END IS NULL OR abs(CASE WHEN regexp_full_match(trim(f[5], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[5], ' ') AS BIGINT) END) > 9223372036854) THEN 'bad ts' END
      WHEN feed = 'ad_click' THEN CASE WHEN len(f) < 5 THEN 'fewer than 5 fields' WHEN CASE WHEN regexp_full_match(trim(f[1], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[1], ' ') AS BIGINT) END IS NULL THEN 'bad user_id' WHEN CASE WHEN regexp_full_match(trim(f[2], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[2], ' ') AS BIGINT) END IS NULL THEN 'bad ad_id' WHEN NULLIF(trim(f[3], ' '), '') IS NULL THEN 'bad province' WHEN (CASE WHEN regexp_full_match(trim(f[5], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[5], ' ') AS BIGINT) END IS NULL OR abs(CASE WHEN regexp_full_match(trim(f[5], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[5], ' ') AS BIGINT) END) > 9223372036854) THEN 'bad ts' END
      WHEN feed = 'login' THEN CASE WHEN len(f) < 4 THEN 'fewer than 4 fields' WHEN CASE WHEN regexp_full_match(trim(f[1], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[1], ' ') AS BIGINT) END IS NULL THEN 'bad user_id' WHEN NULLIF(trim(f[3], ' '), '') IS NULL THEN 'bad event_type' WHEN (CASE WHEN regexp_full_match(trim(f[4], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[4], ' ') AS BIGINT) END IS NULL OR abs(CASE WHEN regexp_full_match(trim(f[4], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[4], ' ') AS BIGINT) END) > 9223372036854) THEN 'bad ts' END
      WHEN feed = 'order' THEN CASE WHEN len(f) < 4 THEN 'fewer than 4 fields' WHEN CASE WHEN regexp_full_match(trim(f[1], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[1], ' ') AS BIGINT) END IS NULL THEN 'bad order_id' WHEN NULLIF(trim(f[2], ' '), '') IS NULL THEN 'bad event_type' WHEN (CASE WHEN regexp_full_match(trim(f[4], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[4], ' ') AS BIGINT) END IS NULL OR abs(CASE WHEN regexp_full_match(trim(f[4], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[4], ' ') AS BIGINT) END) > 9223372036854) THEN 'bad ts' END
      WHEN feed = 'receipt' THEN CASE WHEN len(f) < 3 THEN 'fewer than 3 fields' WHEN NULLIF(trim(f[1], ' '), '') IS NULL THEN 'bad tx_id' WHEN NULLIF(trim(f[2], ' '), '') IS NULL THEN 'bad pay_channel' WHEN (CASE WHEN regexp_full_match(trim(f[3], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[3], ' ') AS BIGINT) END IS NULL OR abs(CASE WHEN regexp_full_match(trim(f[3], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[3], ' ') AS BIGINT) END) > 9223372036854) THEN 'bad ts' END
      ELSE 'unknown feed' END AS reason
  FROM feeds
)
SELECT source, line, reason FROM acc_checked WHERE reason IS NOT NULL
UNION ALL
SELECT source, line, reason FROM feed_checked WHERE reason IS NOT NULL
