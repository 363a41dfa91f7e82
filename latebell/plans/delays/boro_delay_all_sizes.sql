-- uses: timed_incidents
SELECT window_days, time_bucket(to_days(window_days), event_time, TIMESTAMP '1970-01-01') AS window_start,
       window_start + to_days(window_days) AS window_end, boro, count(*) AS events,
       sum(delay_minutes) AS total_delay, avg(delay_minutes) AS avg_delay
FROM (SELECT *, unnest([1, 7, 30]) AS window_days FROM timed_incidents)
WHERE boro IS NOT NULL AND delay_minutes IS NOT NULL
GROUP BY window_days, window_start, boro
