-- uses: delay_feed_events, reason_feed_events
WITH delays AS (
    SELECT date_trunc('hour', event_time) AS window_start, count(*) AS delay_events, avg(delay_minutes) AS avg_delay
    FROM delay_feed_events
    GROUP BY 1
), reasons AS (
    SELECT date_trunc('hour', event_time) AS window_start, reason, count(*) AS top_events,
           (sum(count(*)) OVER (PARTITION BY window_start))::BIGINT AS reason_events
    FROM reason_feed_events
    GROUP BY window_start, reason
    QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, reason) = 1
)
SELECT window_start, coalesce(delay_events, 0) AS delay_events, avg_delay, coalesce(reason_events, 0) AS reason_events,
       reason AS top_reason, coalesce(top_events, 0) AS top_events
FROM delays FULL JOIN reasons USING (window_start)
