-- Page views per UTC hour.
SELECT make_timestamp(h * 3600000000) AS window_start, make_timestamp((h + 1) * 3600000000) AS window_end,
       count(*)::BIGINT AS page_views
FROM (SELECT floor(ts / 3600)::BIGINT AS h FROM behavior_events WHERE trim(behavior, ' ') = 'pv') GROUP BY h
