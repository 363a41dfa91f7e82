-- The rows of the incident table that have a valid time.
-- uses: parsed_incidents
SELECT *, event_time::DATE::TIMESTAMP AS event_day, CASE WHEN NOT is_blank THEN stated_minutes END AS delay_minutes
FROM parsed_incidents
WHERE source = 'table' AND event_time IS NOT NULL
