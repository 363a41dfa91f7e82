-- uses: timed_incidents, top_reasons_all_sizes
SELECT event_day AS window_start, 'delay' AS section,
       row_number() OVER (PARTITION BY event_day ORDER BY boro)::INT AS entry_no, boro AS entry_key,
       count(*) AS events, avg(delay_minutes) AS avg_delay
FROM timed_incidents
WHERE boro IS NOT NULL AND delay_minutes IS NOT NULL
GROUP BY event_day, boro
UNION ALL
SELECT window_start, band, rank_no, reason, events, NULL FROM top_reasons_all_sizes WHERE window_days = 1
