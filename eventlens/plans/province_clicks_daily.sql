-- All, passed and dropped clicks and warned (user, ad) pairs per UTC day and trimmed province.
WITH c AS (
  SELECT floor(ts / 86400)::BIGINT AS d, trim(province, ' ') AS province,
         row_number() OVER (PARTITION BY user_id, ad_id, floor(ts / 86400)
                            ORDER BY ts, trim(province, ' '), city NULLS FIRST) AS n
  FROM ad_clicks
)
SELECT (DATE '1970-01-01' + d::INTEGER) AS day, province, count(*)::BIGINT AS clicks,
       count(*) FILTER (WHERE n <= 100)::BIGINT AS passed, count(*) FILTER (WHERE n > 100)::BIGINT AS dropped,
       count(*) FILTER (WHERE n = 101)::BIGINT AS warned_pairs
FROM c GROUP BY d, province
