-- uses: timed_incidents
SELECT incident_id, event_time, time_bucket(INTERVAL 30 DAY, event_time, TIMESTAMP '1970-01-01') AS window_start,
       boro, how_long_delayed, delay_minutes, avg(delay_minutes) OVER peers AS avg_with,
       avg(delay_minutes) FILTER (delay_minutes <= 300) OVER peers AS avg_without
FROM timed_incidents
WHERE boro IS NOT NULL AND delay_minutes IS NOT NULL
WINDOW peers AS (PARTITION BY window_start, boro)
QUALIFY delay_minutes > 300
