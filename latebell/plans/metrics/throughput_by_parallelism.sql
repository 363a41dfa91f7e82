-- uses: log_headers, metric_log_scan
WITH steady AS (
    SELECT *
    FROM metric_log_scan
    WHERE regexp_matches(metric_id, 'numRecords(In|Out)PerSecond$')
    QUALIFY bool_or(metric_value != 0) OVER (PARTITION BY log_id, metric_id ORDER BY poll_no, item_no)
), rates AS (
    SELECT log_id, IF(metric_id LIKE '%InPerSecond', 'in', 'out') AS direction, avg(metric_value) AS rate
    FROM steady
    GROUP BY log_id, metric_id
)
SELECT vertex_name, direction, parallelism, count(*) AS series_count, avg(rate) AS mean_rate,
       avg(rate) / nullif(first(avg(rate)) OVER (PARTITION BY vertex_name, direction ORDER BY parallelism), 0)
           AS efficiency
FROM rates JOIN log_headers USING (log_id)
WHERE parallelism BETWEEN 1 AND 1000000
GROUP BY 1, 2, 3
