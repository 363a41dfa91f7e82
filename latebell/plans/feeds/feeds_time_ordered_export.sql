-- uses: delay_feed_events, reason_feed_events
SELECT feed, line_id, event_time,
       row_number() OVER (PARTITION BY feed ORDER BY event_time, received_at, line_id) AS replay_no,
       row_number() OVER (PARTITION BY feed ORDER BY received_at, line_id) AS arrival_no
FROM (
    SELECT 'delay' AS feed, line_id, received_at, event_time FROM delay_feed_events
    UNION ALL
    SELECT 'reason', line_id, received_at, event_time FROM reason_feed_events
)
