-- uses: usable_samples
SELECT log_name, metric_id, first(polled_at ORDER BY sample_id) AS started_at, count(*) AS samples,
       list(micros ORDER BY sample_id) AS elapsed_micros, list(metric_value ORDER BY sample_id) AS metric_values
FROM usable_samples
GROUP BY 1, 2
