-- Exact distinct non-NULL page-viewing users per UTC hour.
SELECT make_timestamp(h * 3600000000) AS window_start, make_timestamp((h + 1) * 3600000000) AS window_end,
       count(DISTINCT user_id)::BIGINT AS visitors
FROM (SELECT floor(ts / 3600)::BIGINT AS h, user_id FROM behavior_events WHERE trim(behavior, ' ') = 'pv') GROUP BY h
