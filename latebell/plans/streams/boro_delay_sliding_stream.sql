-- uses: delay_feed_events
SELECT event_day - to_days(days_back) AS window_start, window_start + INTERVAL 7 DAY AS window_end, boro,
       count(*) AS events, avg(delay_minutes) AS avg_delay, max(delay_minutes) AS max_delay
FROM (SELECT *, unnest(range(7)) AS days_back FROM delay_feed_events)
GROUP BY window_start, boro
