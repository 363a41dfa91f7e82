-- uses: parsed_incidents
SELECT line_id, epoch_ms(event_time) AS event_millis, reason, event_millis || ' ' || reason AS feed_line
FROM parsed_incidents
WHERE source = 'export' AND reason IS NOT NULL AND event_time IS NOT NULL
