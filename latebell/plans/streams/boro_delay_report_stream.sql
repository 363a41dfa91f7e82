-- uses: delay_feed_events
SELECT event_day AS window_start, strftime(event_day, '%d-%m-%Y') AS label, boro,
       row_number() OVER (PARTITION BY event_day ORDER BY boro)::INT AS pair_no, avg(delay_minutes) AS avg_delay
FROM delay_feed_events
WHERE newest_before IS NULL OR newest_before < event_day + INTERVAL 1 DAY
GROUP BY event_day, boro
