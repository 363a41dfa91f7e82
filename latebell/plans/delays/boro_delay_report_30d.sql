-- uses: delay_feed_export
WITH averages AS (
    SELECT time_bucket(INTERVAL 30 DAY, epoch_ms(event_millis), TIMESTAMP '1970-01-01') AS window_start, boro,
           avg(delay_minutes) AS avg_delay
    FROM delay_feed_export
    GROUP BY 1, 2
)
SELECT window_start, strftime(window_start, '%d-%m-%Y') AS label, boro,
       row_number() OVER (PARTITION BY window_start ORDER BY boro)::INT AS pair_no, avg_delay
FROM averages
