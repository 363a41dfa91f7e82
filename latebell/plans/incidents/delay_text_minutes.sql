-- uses: parsed_incidents
SELECT incident_id, how_long_delayed, stated_minutes AS delay_minutes
FROM parsed_incidents
WHERE source = 'table'
