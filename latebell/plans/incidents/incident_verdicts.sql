-- What each report does with each row of the incident table.
-- uses: parsed_incidents
SELECT *,
       CASE WHEN is_blank THEN 'skipped' WHEN boro IS NULL THEN 'boro' WHEN stated_minutes IS NULL THEN 'delay'
            WHEN event_time IS NULL THEN 'timestamp' ELSE 'accepted' END AS for_delay,
       CASE WHEN reason IS NULL THEN 'reason' WHEN event_time IS NULL THEN 'timestamp' ELSE 'accepted' END AS for_reason
FROM parsed_incidents
WHERE source = 'table'
