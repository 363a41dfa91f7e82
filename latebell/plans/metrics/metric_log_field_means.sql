-- uses: log_readings
SELECT log_id, metric_id, value_field, count(*) AS samples, avg(metric_value) AS mean_value,
       last(metric_value ORDER BY poll_no, item_no) AS last_value
FROM log_readings
GROUP BY 1, 2, 3
