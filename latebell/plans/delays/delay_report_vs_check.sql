-- uses: timed_incidents
SELECT event_day AS window_start, boro, count(*) AS check_events, avg(stated_minutes) AS check_avg,
       count(*) FILTER (NOT is_blank AND NOT is_arrival) AS feed_events,
       avg(stated_minutes) FILTER (NOT is_blank AND NOT is_arrival) AS feed_avg,
       CASE WHEN feed_events = 0 THEN 'missing' WHEN abs(check_avg - feed_avg) > 1e-6 THEN 'differs'
            ELSE 'same' END AS status
FROM timed_incidents
WHERE boro IS NOT NULL AND stated_minutes IS NOT NULL
GROUP BY 1, 2
