-- uses: parsed_incidents
WITH latest AS (
    SELECT *
    FROM parsed_incidents
    WHERE source = 'table'
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY (
        delivery_no, coalesce(created_on, ''), coalesce(occurred_on, ''), coalesce(raw_boro, ''),
        coalesce(raw_reason, ''), coalesce(how_long_delayed, '')) DESC) = 1
)
SELECT event_time::DATE::TIMESTAMP AS window_start, boro, count(*) AS incidents, avg(stated_minutes) AS avg_delay
FROM latest
WHERE event_time IS NOT NULL AND boro IS NOT NULL AND NOT is_blank AND stated_minutes IS NOT NULL
GROUP BY 1, 2
