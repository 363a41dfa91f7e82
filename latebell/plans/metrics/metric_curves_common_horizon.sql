-- uses: usable_samples
WITH kept AS (
    SELECT *, row_number() OVER (PARTITION BY log_name, metric_id ORDER BY sample_id)::INT AS point_no
    FROM (SELECT *, max(micros) OVER (PARTITION BY vertex) AS horizon FROM usable_samples)
    WHERE metric_value IS DISTINCT FROM previous_value
)
SELECT log_name, metric_id, point_no, micros / 1e6 AS elapsed_seconds, metric_value, false AS padded
FROM kept
UNION ALL
SELECT log_name, metric_id, point_no + 1, horizon / 1e6, metric_value, true
FROM kept
QUALIFY point_no = max(point_no) OVER (PARTITION BY log_name, metric_id) AND micros < horizon
