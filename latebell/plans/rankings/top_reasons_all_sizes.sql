-- uses: timed_incidents
SELECT window_days, time_bucket(to_days(window_days), event_time, TIMESTAMP '1970-01-01') AS window_start, band,
       row_number() OVER (ranking ORDER BY count(*) DESC, reason)::INT AS rank_no, reason, count(*) AS events,
       (sum(count(*)) OVER ranking)::BIGINT AS band_events
FROM (SELECT *, unnest([1, 7, 30]) AS window_days FROM timed_incidents)
WHERE reason IS NOT NULL AND band IS NOT NULL
GROUP BY window_days, window_start, band, reason
WINDOW ranking AS (PARTITION BY window_days, window_start, band)
QUALIFY rank_no <= 3
