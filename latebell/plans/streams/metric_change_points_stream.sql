-- uses: usable_samples
SELECT sample_id, log_name, metric_id, polled_at, metric_value, previous_value, micros / 1e6 AS elapsed_seconds
FROM usable_samples
WHERE metric_value IS DISTINCT FROM previous_value
