-- uses: reason_feed_events
WITH ranked AS (
    SELECT time_bucket(INTERVAL 7 DAY, event_time, TIMESTAMP '1970-01-01') AS window_start, band, reason,
           count(*) AS events,
           row_number() OVER (PARTITION BY window_start, band ORDER BY count(*) DESC, reason)::INT AS rank_no
    FROM reason_feed_events
    WHERE band IS NOT NULL
    GROUP BY window_start, band, reason
), week_before AS (
    SELECT * REPLACE (window_start + INTERVAL 7 DAY AS window_start) FROM ranked
), moves AS (
    SELECT window_start, band, reason, ranked.rank_no, coalesce(ranked.events, 0) AS events,
           week_before.rank_no AS previous_rank, coalesce(week_before.events, 0) AS previous_events
    FROM ranked FULL JOIN week_before USING (window_start, band, reason)
)
SELECT *,
       CASE WHEN coalesce(previous_rank, 4) > 3 THEN 'entered' WHEN coalesce(rank_no, 4) > 3 THEN 'left'
            WHEN rank_no < previous_rank THEN 'up' WHEN rank_no > previous_rank THEN 'down' ELSE 'same' END AS movement
FROM moves SEMI JOIN ranked USING (window_start, band)
WHERE rank_no <= 3 OR previous_rank <= 3
