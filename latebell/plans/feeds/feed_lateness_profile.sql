-- uses: delay_feed_events, reason_feed_events
WITH feeds AS (
    SELECT 'delay' AS feed, line_id, received_at, event_time FROM delay_feed_events
    UNION ALL
    SELECT 'reason', line_id, received_at, event_time FROM reason_feed_events
), marked AS (
    SELECT *, max(event_time) OVER (
        PARTITION BY feed ORDER BY received_at, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM feeds
), windowed AS (
    SELECT *, time_bucket(to_days(window_days), event_time, TIMESTAMP '1970-01-01') AS window_start
    FROM (SELECT *, unnest([1, 7, 30]) AS window_days FROM marked)
)
SELECT feed, window_days, window_start, count(*) AS events, count(*) FILTER (event_time < mark) AS out_of_order,
       count(*) FILTER (mark >= window_start + to_days(window_days)) AS late_events,
       coalesce(max(epoch_ms(mark) - epoch_ms(event_time)) FILTER (event_time < mark), 0) AS max_lag_millis
FROM windowed
GROUP BY 1, 2, 3
