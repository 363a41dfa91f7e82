-- uses: usable_samples
WITH held AS (
    SELECT *, lead(micros) OVER (PARTITION BY log_name, metric_id ORDER BY polled_at, sample_id) - micros AS held_micros
    FROM usable_samples
)
SELECT log_name, metric_id, count(*) AS samples, avg(metric_value) AS mean_value, max(metric_value) AS peak_value,
       (max(micros) - min(micros)) / 1e6 AS span_seconds,
       sum(metric_value * held_micros / 1e6) / nullif(span_seconds, 0) AS weighted_mean
FROM held
GROUP BY 1, 2
