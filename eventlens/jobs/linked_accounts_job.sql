-- Accounts reachable from each other over shared addresses.
WITH RECURSIVE used AS (
  SELECT DISTINCT user_id, ip FROM login_events WHERE ip <> ''
), links AS (
  SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM used a JOIN used b USING (ip)
), reached AS (
  SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a
), grouped AS (
  SELECT a AS user_id, min(b) AS group_id, count(*) AS accounts FROM reached GROUP BY a HAVING count(*) > 1
)
SELECT user_id, group_id, accounts, ips
FROM grouped JOIN (SELECT group_id, count(DISTINCT ip) AS ips FROM grouped JOIN used USING (user_id) GROUP BY group_id) USING (group_id)
