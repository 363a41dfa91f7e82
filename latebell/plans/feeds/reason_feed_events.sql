-- The valid lines of the reason feed, each with the newest event time of all earlier deliveries.
-- uses: reason_line_decode
WITH decoded AS (
    SELECT line_id, delivery_no, received_at, event_time, event_day, reason, band
    FROM reason_line_decode JOIN reason_lines USING (line_id)
    WHERE valid
), deliveries AS (
    SELECT delivery_no, max(event_time) AS newest FROM decoded GROUP BY 1
)
SELECT *, (SELECT max(newest) FROM deliveries WHERE deliveries.delivery_no < decoded.delivery_no) AS newest_before
FROM decoded
