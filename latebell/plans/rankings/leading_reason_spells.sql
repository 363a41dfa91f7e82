-- uses: timed_incidents
WITH leaders AS (
    SELECT boro, band, event_day, reason, count(*) AS events
    FROM timed_incidents
    WHERE boro IS NOT NULL AND reason IS NOT NULL AND band IS NOT NULL
    GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY boro, band, event_day ORDER BY count(*) DESC, reason) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY boro, band ORDER BY event_day)
              - row_number() OVER (PARTITION BY boro, band, reason ORDER BY event_day) AS island
    FROM leaders
)
SELECT boro, band, min(event_day)::DATE AS first_day, max(event_day)::DATE AS last_day, reason,
       count(*) AS days_led, sum(events)::BIGINT AS events
FROM islands
GROUP BY boro, band, reason, island
