-- uses: usable_samples
SELECT log_name, metric_id, min(sample_id) AS first_sample_id, first(polled_at ORDER BY sample_id) AS started_at,
       count(*) AS samples, first(previous_value ORDER BY sample_id) AS value_before,
       last(next_at ORDER BY sample_id) AS recovered_at,
       (epoch_us(recovered_at) - epoch_us(started_at)) / 1e6 AS stall_seconds
FROM usable_samples
WHERE metric_value = 0 AND readings_so_far > 0
GROUP BY log_name, metric_id, readings_so_far
