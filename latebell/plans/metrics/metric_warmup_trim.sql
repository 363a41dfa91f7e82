-- uses: usable_samples
SELECT sample_id, log_name, metric_id, metric_value,
       (micros - arg_min(micros, sample_id) FILTER (readings_so_far > 0) OVER series) / 1e6 AS elapsed_seconds,
       count(*) FILTER (readings_so_far = 0) OVER series AS warmup_samples
FROM usable_samples
WINDOW series AS (PARTITION BY log_name, metric_id)
QUALIFY readings_so_far > 0
