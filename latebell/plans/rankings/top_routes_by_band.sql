-- uses: timed_incidents
SELECT time_bucket(INTERVAL 7 DAY, event_time, TIMESTAMP '1970-01-01') AS window_start, boro, band,
       row_number() OVER (ranking ORDER BY count(*) DESC, route_no)::INT AS rank_no, route_no, count(*) AS events,
       count(*) OVER ranking AS routes
FROM timed_incidents
WHERE boro IS NOT NULL AND route_no IS NOT NULL AND band IS NOT NULL
GROUP BY window_start, boro, band, route_no
WINDOW ranking AS (PARTITION BY window_start, boro, band)
QUALIFY rank_no <= 3
