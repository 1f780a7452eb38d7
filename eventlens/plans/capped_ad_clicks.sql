-- First 100 clicks per user, ad and UTC day in (ts, trimmed province, city NULL first) order.
WITH c AS (
  SELECT user_id, ad_id, trim(province, ' ') AS province, city, ts,
         row_number() OVER (PARTITION BY user_id, ad_id, floor(ts / 86400)
                            ORDER BY ts, trim(province, ' '), city NULLS FIRST) AS n
  FROM ad_clicks
)
SELECT user_id, ad_id, province, city, make_timestamp(ts * 1000000) AS ts FROM c WHERE n <= 100
