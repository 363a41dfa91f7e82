-- uses: parsed_incidents
WITH ranked AS (
    SELECT time_bucket(INTERVAL 7 DAY, event_time, TIMESTAMP '1970-01-01') AS window_start, band,
           reason || ',' || count(*) AS entry,
           row_number() OVER (PARTITION BY window_start, band ORDER BY count(*) DESC, reason) AS rank_no
    FROM parsed_incidents
    WHERE source = 'export' AND reason IS NOT NULL AND band IS NOT NULL
    GROUP BY window_start, band, reason
)
SELECT window_start,
       concat_ws(',', strftime(window_start, '%d-%m-%Y'),
                 'AM', string_agg(entry, ',' ORDER BY rank_no) FILTER (band = 'AM'),
                 'PM', coalesce(string_agg(entry, ',' ORDER BY rank_no) FILTER (band = 'PM'), '')) AS report_line
FROM ranked
WHERE rank_no <= 3
GROUP BY 1
