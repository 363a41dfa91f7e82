-- The samples with a time and a finite value, each with its vertex and its place in its series.
SELECT *, split_part(log_name, '.', 1) AS vertex, lag(metric_value) OVER in_order AS previous_value,
       lead(polled_at) OVER in_order AS next_at,
       epoch_us(polled_at) - first(epoch_us(polled_at)) OVER in_order AS micros,
       count(*) FILTER (metric_value != 0) OVER in_order AS readings_so_far
FROM metric_samples
WHERE polled_at IS NOT NULL AND isfinite(metric_value)
WINDOW in_order AS (PARTITION BY log_name, metric_id ORDER BY sample_id)
