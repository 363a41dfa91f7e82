-- uses: timed_incidents
WITH events AS MATERIALIZED (
    SELECT row_number() OVER () AS event_no, coalesce(company, '') AS company, boro, reason,
           time_bucket(INTERVAL 30 DAY, event_time, TIMESTAMP '1970-01-01') AS window_start,
           CASE WHEN delay_minutes BETWEEN 1 AND 300 THEN delay_minutes END AS minutes,
           CASE WHEN regexp_full_match(created_on, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6}')
                     AND created_on NOT LIKE '0000%'
                THEN date_diff('millisecond', event_time, TRY_CAST(created_on[:23] AS TIMESTAMP)) / 1000 END AS filing
    FROM timed_incidents
), expectations AS (
    SELECT own.event_no, avg(peer.minutes) AS expected
    FROM events own JOIN events peer USING (window_start, boro, reason)
    WHERE own.company != peer.company AND own.minutes IS NOT NULL
    GROUP BY 1
)
SELECT window_start, company, count(*) AS events, count(expected) AS compared,
       avg(minutes) FILTER (expected IS NOT NULL) AS avg_delay, avg(expected) AS peer_delay,
       median(filing) AS median_filing_seconds
FROM events LEFT JOIN expectations USING (event_no)
GROUP BY 1, 2
