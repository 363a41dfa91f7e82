-- uses: timed_incidents
WITH gaps AS (
    SELECT *,
           event_time > lag(event_time) OVER (PARTITION BY route_no ORDER BY event_time) + INTERVAL 30 MINUTE
               AS is_break
    FROM timed_incidents
    WHERE route_no IS NOT NULL
), chains AS (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY route_no ORDER BY event_time) AS chain_no FROM gaps
)
SELECT route_no, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS events,
       sum(delay_minutes) AS total_delay
FROM chains
GROUP BY route_no, chain_no
HAVING count(*) >= 2
