-- uses: metric_log_scan
WITH samples AS (
    SELECT log_id, vertex_name, metric_id, metric_value, row_number() OVER in_order AS place,
           epoch_us(polled_at) - first(epoch_us(polled_at)) OVER in_order AS micros,
           metric_value IS DISTINCT FROM lag(metric_value) OVER in_order AS is_change,
           lead(poll_no) OVER in_order IS NULL AS is_last,
           avg(metric_value) OVER (PARTITION BY log_id, metric_id) AS series_mean
    FROM metric_log_scan
    WINDOW in_order AS (PARTITION BY log_id, metric_id ORDER BY poll_no, item_no)
), kept AS (
    SELECT *, false AS padded
    FROM samples
    WHERE is_change OR is_last
    QUALIFY is_change OR micros != lag(micros) OVER (PARTITION BY log_id, metric_id ORDER BY place)
), points AS (
    FROM kept
    UNION ALL
    SELECT * REPLACE (place + 1 AS place, 60000000 AS micros, true AS padded)
    FROM (FROM kept QUALIFY place = max(place) OVER (PARTITION BY log_id, metric_id) AND micros < 60000000)
)
SELECT log_id, vertex_name, metric_id,
       row_number() OVER (PARTITION BY log_id, metric_id ORDER BY place)::INT AS point_no,
       micros / 1e6 AS elapsed_seconds, metric_value, padded, series_mean
FROM points
