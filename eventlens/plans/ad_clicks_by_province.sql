-- Capped clicks per trimmed province, 1 hour windows sliding by 5 s (720 per click).
WITH c AS (
  SELECT trim(province, ' ') AS province, ts,
         row_number() OVER (PARTITION BY user_id, ad_id, floor(ts / 86400)
                            ORDER BY ts, trim(province, ' '), city NULLS FIRST) AS n
  FROM ad_clicks
), ends AS (
  SELECT province, (floor(ts / 5)::BIGINT + g.i) * 5 AS we FROM c CROSS JOIN range(1, 721) AS g(i) WHERE n <= 100
)
SELECT make_timestamp((we - 3600) * 1000000) AS window_start, make_timestamp(we * 1000000) AS window_end,
       province, count(*)::BIGINT AS clicks
FROM ends GROUP BY we, province
