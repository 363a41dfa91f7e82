-- Each day's ranking line and event count, once with the late events and once without.
-- uses: reason_feed_events
WITH ranked AS (
    SELECT with_late, event_day, band, count(*) AS events, reason || ',' || count(*) AS entry,
           row_number() OVER (PARTITION BY with_late, event_day, band ORDER BY count(*) DESC, reason) AS rank_no
    FROM (SELECT *, unnest([true, false]) AS with_late FROM reason_feed_events)
    WHERE band IS NOT NULL AND (with_late OR newest_before IS NULL OR newest_before < event_day + INTERVAL 1 DAY)
    GROUP BY with_late, event_day, band, reason
)
SELECT with_late, event_day AS window_start, sum(events)::BIGINT AS events,
       concat_ws(',', strftime(event_day, '%d-%m-%Y'),
                 'AM', string_agg(entry, ',' ORDER BY rank_no) FILTER (band = 'AM' AND rank_no <= 3),
                 'PM', coalesce(string_agg(entry, ',' ORDER BY rank_no) FILTER (band = 'PM' AND rank_no <= 3), '')
       ) AS report_line
FROM ranked
GROUP BY with_late, event_day
