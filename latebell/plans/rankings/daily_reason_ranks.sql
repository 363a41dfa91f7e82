-- Every reason of the reason feed, ranked within its day and band.
-- uses: reason_feed_events
SELECT event_day AS window_start, band, reason, count(*) AS events,
       row_number() OVER (PARTITION BY event_day, band ORDER BY count(*) DESC, reason)::INT AS rank_no
FROM reason_feed_events
WHERE band IS NOT NULL
GROUP BY event_day, band, reason
