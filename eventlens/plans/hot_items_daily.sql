-- Top 3 items by page views per UTC day.
WITH counts AS (
  SELECT floor(ts / 86400)::BIGINT AS d, item_id, count(*) AS views
  FROM behavior_events WHERE trim(behavior, ' ') = 'pv' GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY d ORDER BY views DESC, item_id) AS rnk FROM counts
)
SELECT (DATE '1970-01-01' + d::INTEGER) AS day, rnk::INTEGER AS rank, item_id, views::BIGINT AS views
FROM ranked WHERE rnk <= 3
