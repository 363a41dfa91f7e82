-- uses: parsed_incidents
SELECT incident_id, how_long_delayed, event_time, left(arrival::VARCHAR, 5) AS arrival_clock,
       stated_minutes AS delay_minutes
FROM parsed_incidents
WHERE source = 'table' AND is_arrival
