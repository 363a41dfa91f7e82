-- uses: daily_ranking_lines
SELECT window_start, report_line FROM daily_ranking_lines WHERE NOT with_late
