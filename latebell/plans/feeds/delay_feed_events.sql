-- The valid lines of the delay feed, each with the newest event time of all earlier deliveries.
-- uses: delay_line_decode
WITH decoded AS (
    SELECT line_id, delivery_no, received_at, event_time, event_time::DATE::TIMESTAMP AS event_day, boro, delay_minutes
    FROM delay_line_decode JOIN delay_lines USING (line_id)
    WHERE valid
), deliveries AS (
    SELECT delivery_no, max(event_time) AS newest FROM decoded GROUP BY 1
)
SELECT *, (SELECT max(newest) FROM deliveries WHERE deliveries.delivery_no < decoded.delivery_no) AS newest_before
FROM decoded
