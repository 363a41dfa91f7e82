-- uses: timed_incidents
WITH ranked AS (
    SELECT time_bucket(INTERVAL 7 DAY, event_time, TIMESTAMP '2015-08-27') AS window_start, band,
           count(*) AS events, reason || ',' || count(*) || ',' AS entry,
           row_number() OVER (PARTITION BY window_start, band ORDER BY count(*) DESC, reason) AS rank_no
    FROM timed_incidents
    WHERE reason IS NOT NULL
    GROUP BY window_start, band, reason
)
SELECT window_start, sum(IF(band IS NULL, events, 0))::BIGINT AS discarded,
       concat(strftime(window_start, '%d-%m-%Y'),
              ',AM,', string_agg(entry, '' ORDER BY rank_no) FILTER (band = 'AM' AND rank_no <= 3),
              ',PM,', string_agg(entry, '' ORDER BY rank_no) FILTER (band = 'PM' AND rank_no <= 3)) AS report_line
FROM ranked
GROUP BY 1
