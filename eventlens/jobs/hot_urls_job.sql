-- Whole job: top 5 URLs per 10 minute window sliding by 5 s over the valid access-log lines.
WITH src AS (
  SELECT string_split(line, ' ') AS f FROM access_log
), p AS (
  SELECT f[7] AS url, CASE WHEN regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') END AS ts, len(f) AS n
  FROM src
), req AS (
  SELECT url, epoch(ts)::BIGINT AS t FROM p WHERE n >= 7 AND ts IS NOT NULL
), ends AS (
  SELECT url, (floor(t / 5)::BIGINT + g.i) * 5 AS we FROM req CROSS JOIN range(1, 121) AS g(i)
), counts AS (
  SELECT we, url, count(*) AS requests FROM ends GROUP BY we, url
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY we ORDER BY requests DESC, url) AS rnk FROM counts
)
SELECT make_timestamp(we * 1000000) AS window_end, rnk::INTEGER AS rank, url, requests::BIGINT AS requests
FROM ranked WHERE rnk <= 5
