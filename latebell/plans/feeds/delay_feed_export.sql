-- uses: parsed_incidents
SELECT line_id, epoch_ms(event_time) AS event_millis, boro, stated_minutes AS delay_minutes
FROM parsed_incidents
WHERE source = 'export' AND NOT is_blank AND stated_minutes IS NOT NULL AND boro IS NOT NULL AND event_time IS NOT NULL
