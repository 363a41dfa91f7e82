-- uses: daily_ranking_lines
SELECT window_start, streamed.report_line AS streamed_line, recounted.report_line AS full_line,
       recounted.events - coalesce(streamed.events, 0) AS late_events
FROM (FROM daily_ranking_lines WHERE with_late) AS recounted
LEFT JOIN (FROM daily_ranking_lines WHERE NOT with_late) AS streamed USING (window_start)
WHERE streamed_line IS DISTINCT FROM full_line
