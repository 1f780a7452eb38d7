-- One warning per user, ad and UTC day with more than 100 clicks, at click 101.
WITH c AS (
  SELECT user_id, ad_id, floor(ts / 86400)::BIGINT AS d, ts,
         row_number() OVER (PARTITION BY user_id, ad_id, floor(ts / 86400)
                            ORDER BY ts, trim(province, ' '), city NULLS FIRST) AS n
  FROM ad_clicks
)
SELECT user_id, ad_id, (DATE '1970-01-01' + d::INTEGER) AS day, make_timestamp(ts * 1000000) AS warning_time,
       'Click over 100 times today' AS message
FROM c WHERE n = 101
