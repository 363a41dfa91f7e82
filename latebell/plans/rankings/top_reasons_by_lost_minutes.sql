-- uses: timed_incidents
WITH totals AS (
    SELECT time_bucket(INTERVAL 30 DAY, event_time, TIMESTAMP '1970-01-01') AS window_start, boro, reason,
           count(*) AS events, sum(delay_minutes) AS lost_minutes
    FROM timed_incidents
    WHERE boro IS NOT NULL AND reason IS NOT NULL AND delay_minutes IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT window_start, boro, row_number() OVER (ranking ORDER BY round(lost_minutes, 3) DESC, reason)::INT AS rank_no,
       reason, events, lost_minutes, lost_minutes / nullif(sum(lost_minutes) OVER ranking, 0) AS share
FROM totals
WINDOW ranking AS (PARTITION BY window_start, boro)
QUALIFY rank_no <= 3
