-- uses: delay_feed_events
WITH arrivals AS (
    SELECT *, coalesce(newest_before >= event_day + INTERVAL 8 DAY, false) AS too_late
    FROM delay_feed_events
    QUALIFY max(event_time) OVER () >= event_day + INTERVAL 8 DAY
)
SELECT event_day AS window_start, boro, count(*) FILTER (NOT too_late) AS events,
       avg(delay_minutes) FILTER (NOT too_late) AS avg_delay, count(*) FILTER (too_late) AS dropped
FROM arrivals
GROUP BY 1, 2
