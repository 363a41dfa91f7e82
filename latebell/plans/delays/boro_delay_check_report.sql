-- uses: timed_incidents
SELECT time_bucket(INTERVAL 30 DAY, event_time, TIMESTAMP '2015-08-27') AS window_start,
       strftime(window_start, '%d-%m-%Y') AS label, boro, count(*) AS events, avg(stated_minutes) AS avg_delay
FROM timed_incidents
WHERE boro IS NOT NULL AND stated_minutes IS NOT NULL
GROUP BY 1, 3
