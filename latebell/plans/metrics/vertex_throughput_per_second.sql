-- uses: usable_samples
WITH readings AS (
    SELECT vertex, metric_id, date_trunc('second', polled_at) + to_seconds(step) AS second_start,
           last(metric_value ORDER BY polled_at, sample_id) AS rate
    FROM (SELECT *, unnest(range(6)) AS step FROM usable_samples)
    GROUP BY vertex, log_name, metric_id, second_start
)
SELECT vertex, metric_id, second_start, count(*)::INT AS subtasks, sum(rate) AS total_rate, max(rate) AS max_rate
FROM readings
GROUP BY 1, 2, 3
