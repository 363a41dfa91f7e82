-- uses: delay_feed_events
WITH anchored AS (
    SELECT *, first(event_day) OVER (ORDER BY received_at, line_id) AS origin FROM delay_feed_events
), averages AS (
    SELECT origin, time_bucket(INTERVAL 7 DAY, event_time, origin) AS window_start, boro, count(*) AS events,
           avg(delay_minutes) AS avg_delay
    FROM anchored
    GROUP BY 1, 2, 3
)
SELECT (date_diff('day', origin, window_start) // 7)::INT AS window_no, window_start, sum(events)::BIGINT AS events,
       list(boro ORDER BY boro) AS boros, list(avg_delay ORDER BY boro) AS avg_delays
FROM averages
GROUP BY 1, 2
