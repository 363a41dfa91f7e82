-- uses: log_headers, metric_log_scan
WITH held AS (
    SELECT *, metric_value * coalesce(date_diff('microsecond', polled_at, lead(polled_at) OVER (
        PARTITION BY log_id, metric_id ORDER BY polled_at, poll_no, item_no
    )), 0) / 1e6 AS records
    FROM metric_log_scan
), sampled AS (
    SELECT log_id, min(polled_at) AS first_at, max(polled_at) AS last_at,
           sum(records) FILTER (suffix(metric_id, 'numRecordsInPerSecond')) AS taken,
           sum(records) FILTER (suffix(metric_id, 'numRecordsOutPerSecond')) AS given
    FROM held
    GROUP BY 1
)
SELECT split_part(log_name, '.', 1) AS vertex, coalesce(arg_min(given_name, log_id), 'missing') AS vertex_name,
       arg_min(parallelism, log_id) FILTER (parallelism BETWEEN 1 AND 1000000) AS parallelism,
       count(*) AS logs, count(*) - count(first_at) AS silent_logs, min(first_at) AS started_at,
       date_diff('microsecond', min(first_at), max(last_at)) / 1e6 AS span_seconds,
       sum(taken) AS records_in, sum(given) AS records_out
FROM metric_logs JOIN log_headers USING (log_id) LEFT JOIN sampled USING (log_id)
GROUP BY 1
