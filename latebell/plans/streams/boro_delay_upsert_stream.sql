-- uses: delay_feed_events
SELECT event_day AS window_start, boro, count(*) AS events, avg(delay_minutes) AS avg_delay,
       min(delivery_no) AS first_delivery, max(delivery_no) AS last_delivery
FROM delay_feed_events
GROUP BY 1, 2
