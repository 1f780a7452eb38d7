-- Valid web-server log lines as typed requests; the time field is read as UTC.
WITH src AS (
  SELECT string_split(line, ' ') AS f FROM access_log
), p AS (
  SELECT f, CASE WHEN regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') END AS ts
  FROM src
)
SELECT f[1] AS ip, f[2] AS user_id, ts, f[6] AS method, f[7] AS url FROM p WHERE len(f) >= 7 AND ts IS NOT NULL
