-- uses: delay_feed_events, usable_profiles
SELECT profile_name, time_bucket(to_hours(window_hours), event_time, TIMESTAMP '1970-01-01') AS window_start,
       left(strftime(window_start, '%d-%m-%Y %H:%M:%S'), label_length) AS label, boro, avg(delay_minutes) AS avg_delay
FROM delay_feed_events, usable_profiles
GROUP BY profile_name, window_start, label_length, boro
