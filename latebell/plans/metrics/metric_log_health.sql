-- uses: log_headers, log_polls, metric_log_scan
WITH stepped AS (
    SELECT log_id, poll_no, items,
           epoch_us(polled_at) - lag(epoch_us(polled_at)) OVER (PARTITION BY log_id ORDER BY poll_no) AS step
    FROM log_polls
), logs AS (
    SELECT log_id, vertex_name, NOT regexp_matches(body, '(^|\[" *\d{1,10}([.,]\d{1,6})? *"\])$') AS cut_off,
           (SELECT count(*) FROM metric_log_scan WHERE log_id = log_headers.log_id) AS samples
    FROM log_headers
)
SELECT log_id, vertex_name, count(poll_no) AS polls, count(poll_no) - count(items) AS corrupt_polls,
       count(*) FILTER (len(items) = 0) AS empty_polls, samples, count(*) FILTER (step < 0) AS backward_steps,
       max(step) / 1e6 AS longest_gap_seconds, cut_off
FROM logs LEFT JOIN stepped USING (log_id)
GROUP BY log_id, vertex_name, samples, cut_off
