-- uses: delay_feed_events
WITH hourly AS (
    SELECT event_day, boro, hour(event_time)::INT AS clock_hour, count(*) AS hour_events, avg(delay_minutes) AS hour_avg
    FROM delay_feed_events
    GROUP BY 1, 2, 3
)
SELECT event_day AS window_start, boro, count(*)::INT AS active_hours, sum(hour_events)::BIGINT AS events,
       first(clock_hour ORDER BY hour_events DESC, clock_hour) AS peak_hour, max(hour_events) AS peak_events,
       max(hour_avg) AS worst_hourly_avg
FROM hourly
GROUP BY 1, 2
