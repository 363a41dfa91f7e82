-- uses: timed_incidents
SELECT incident_id, event_time, event_day, boro, reason, route_no, bus_no, delay_minutes, delivery_no
FROM timed_incidents
